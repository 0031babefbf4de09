"""Invented prose for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "ho", "ju", "ka", "lo", "mi") for b in ("n", "rt", "sel", "tum", "vo", "xi", "zar")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))
