"""Name keys for exact-key record linkage across feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational suffixes removed from the end of a name key, once each, in this order.
NAME_SUFFIXES = (" jr", " sr", " ii", " iii", " iv")


def name_key(name: Column) -> Column:
    """Normalise a person's name into a linkage key.

    Null becomes ''. Otherwise the text is lower-cased, every character other
    than a-z and space is deleted (accents, digits, apostrophes, hyphens, dots,
    tabs), runs of spaces collapse to one, the ends are trimmed, and each suffix
    of ``NAME_SUFFIXES`` is stripped from the end at most once, in order.
    """
    key = F.lower(name)
    key = F.regexp_replace(key, r"[^a-z ]", "")
    key = F.trim(F.regexp_replace(key, r" +", " "))
    for suffix in NAME_SUFFIXES:
        key = F.regexp_replace(key, suffix + "$", "")
    return F.coalesce(key, F.lit(""))
