"""Reaction term lists.

``reactions`` holds every reaction on a report as comma separated text.
Terms are trimmed of surrounding spaces and empty pieces are dropped;
case and accents are kept.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def reaction_terms(reactions: str | Column = "reactions") -> Column:
    """Array of the listed terms, in order, repeats kept (NULL for NULL input)."""
    c = F.col(reactions) if isinstance(reactions, str) else reactions
    pieces = F.transform(F.split(c, ",", -1), lambda t: F.trim(t))
    return F.filter(pieces, lambda t: t != F.lit(""))


# Letters of the alphabetic scripts that Unicode also writes as a base letter and combining marks.
_ACCENTED = [c for c in map(chr, range(0x80, 0x3000)) if c.isalpha() and unicodedata.normalize("NFD", c) != c]
_BASES = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def folded_term(term: str | Column) -> Column:
    """The term without outer spaces, letter case and accents: what its spellings have in common."""
    plain = F.translate(F.lower(F.trim(term)), "".join(_ACCENTED), "".join(_BASES))
    return F.regexp_replace(plain, r"\p{M}", "")
