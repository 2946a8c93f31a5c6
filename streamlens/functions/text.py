"""Tokenising text lines.

A token is whatever lies between two single spaces (U+0020).  Leading,
trailing and doubled spaces therefore give empty tokens, and an empty line
gives exactly one empty token.  Tabs, carriage returns and no-break spaces
are not separators.  Nothing is folded, trimmed or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " "


def split_words(line: Column | str) -> Column:
    """Array of the line's tokens; ``limit=-1`` keeps trailing empty tokens."""
    return F.split(_col(line), SEPARATOR, -1)


def token_count(line: Column | str) -> Column:
    """Number of tokens of a line (an empty line has one)."""
    return F.size(split_words(line))


def longer_than(word: Column | str, n: int) -> Column:
    """True when the token has more than ``n`` Unicode code points."""
    return F.length(_col(word)) > F.lit(n)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one holding only spaces, tabs and CRs."""
    return F.btrim(_col(line), F.lit(" \t\r")) == ""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
