"""Text expressions: folding country names to the survey's spelling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that carry a stroke rather than a combining accent, so Unicode
# decomposition does not reduce them to a base letter.
STROKED_LETTERS = {"Ł": "L", "ł": "l", "Ø": "O", "ø": "o", "Đ": "D", "đ": "d"}


def _base_letter(ch: str) -> str:
    """``ch`` without its accent: the decomposition's base letter, strokes by table."""
    if ch in STROKED_LETTERS:
        return STROKED_LETTERS[ch]
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


def _fold_table() -> tuple[str, str]:
    """Source and target characters of the one-pass name folding.

    Built by rule over ASCII capitals, the Latin-1 Supplement and Latin
    Extended-A/B blocks, and the space: each character maps to the lower-case
    base letter of its decomposition when that is one ASCII letter, the space to
    ``_``. One ``translate`` then lowers, strips accents and joins words, without
    the locale-aware (and much slower) ``lower``.
    """
    src, dst = [" "], ["_"]
    for code in [*range(ord("A"), ord("Z") + 1), *range(0xC0, 0x250)]:
        ch = chr(code)
        target = _base_letter(ch).lower()
        if target != ch and len(target) == 1 and target.isascii() and target.isalpha():
            src.append(ch)
            dst.append(target)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def fold_name(c: Column) -> Column:
    """Lower case, accents dropped (``Ł`` as ``l``), spaces as ``_``.

    This is how the survey spells a country in its column header. Letters
    outside the Latin blocks are kept as they are.
    """
    return F.translate(c, FOLD_FROM, FOLD_TO)


def fold_name_py(name: str) -> str:
    """The same folding in plain Python, for names known to the driver."""
    return name.translate(str.maketrans(FOLD_FROM, FOLD_TO))
