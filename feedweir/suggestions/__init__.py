"""Suggestions for data curators: corrections for misspelled codes, missing labels, and rules for new exports."""
