"""Prepare a text corpus for language model training: filter, deduplicate, redact, mix, pack and search.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Vector operators take one with
an integer ``vec_id`` and an ``embedding`` column. Each id identifies a single text or vector, but duplicate rows
are allowed. Other columns may have any name: they are ignored, or passed through unchanged by operators that
return their input rows.
"""
