"""Helpers for generating synthetic test text."""

from __future__ import annotations

import random

CONFLICTING_COLUMN_NAMES = (
    "row id key keys label block shard group copies copy start end length ids kind rank score count spans rate place "
    "identity digest good draw matches in_target tokens dimensions cost representative _position odd.name"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed, Zipf-like word distribution."""
    return " ".join(
        number_to_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def number_to_word(number: int) -> str:
    """Encode a number as an alphabetic word, using two letters per digit."""
    return "".join(
        "ta ri mo su ne pi lu vo ky zh".split()[int(digit)] for digit in str(number)
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text and word, duplicate texts and rows, and extreme IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Twin text 🌧",
        "Twin text 🌧",
        generate_text(random.Random(0), 60_000),
    ]
    rows = list(enumerate([*texts, "z" * 20_000], first_id))
    return [
        *rows,
        rows[3],
        (None, "a text without an id"),
        (-5, "a negative id"),
        (2**62, "a huge id"),
    ]
