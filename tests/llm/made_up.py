"""Synthetic text data and text helpers for tests."""

import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÄÖ\u00a0ü 漢字 😀 \x00\x1c İ",
    "a b\n\na b\n \n \na b",
]


def random_text(seed, length, vocab_size=5000):
    """Generate ``length`` random words, deterministically for the given arguments."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):03}" for _ in range(length))


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
