"""Text comparison helpers.

Status, type and category words in the marketplace are compared ignoring case
and accents while white space stays significant.  ``fold`` turns a string
column into that comparison form with built-in JVM expressions only, so the
comparison stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _composed_letters() -> dict[str, str]:
    """Every lower-case letter that Unicode composes of a base letter and marks, with its base letter."""
    found = {}
    for code in range(0xC0, 0x2000):
        base, marks = unicodedata.normalize("NFD", chr(code))[:1], unicodedata.normalize("NFD", chr(code))[1:]
        if marks and chr(code).islower() and all(map(unicodedata.combining, marks)):
            found[chr(code)] = base
    return found


_LETTERS = _composed_letters()
ACCENTED, UNACCENTED = "".join(_LETTERS), "".join(_LETTERS.values())


def fold(col: Column | str) -> Column:
    """Lower-case ``col`` and drop accents, keeping white space as given.

    Marks that stand apart from their letter go as well, also those that lower-casing sets apart.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(F.lower(c), r"\p{M}+", ""), ACCENTED, UNACCENTED)


def fold_literal(word: str) -> str:
    """Python twin of :func:`fold` for literal words used in comparisons."""
    bare = "".join(ch for ch in word.lower() if not unicodedata.category(ch).startswith("M"))
    return bare.translate(str.maketrans(_LETTERS))


def same_word(col: Column | str, word: str) -> Column:
    """True where ``col`` equals ``word`` ignoring case and accents."""
    return fold(col) == F.lit(fold_literal(word))


def one_of(col: Column | str, words: list[str] | tuple[str, ...]) -> Column:
    """True where ``col`` is one of ``words`` ignoring case and accents."""
    return fold(col).isin([fold_literal(w) for w in words])
