"""Column expressions for splitting lines into word tokens.

A token is a piece of a line cut at every space, carriage return and line
feed.  Tabs, punctuation, case and Unicode form are kept.  A token is kept when
it is at least two UTF-16 code units long, so a lone character outside the
basic multilingual plane (one code point, two UTF-16 units) survives while a
lone composed letter is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, carriage return, line feed.
TOKEN_SEPARATORS = "[ \r\n]"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c: Column | str) -> Column:
    """Length of a string in UTF-16 code units (Java / Scala ``String.length``)."""
    return F.octet_length(F.encode(_as_col(c), "UTF-16LE")) / F.lit(2)


def is_kept_token(c: Column | str) -> Column:
    """True when a token is at least two UTF-16 units long.

    Equivalent to ``utf16_length(c) >= 2`` but cheaper: a string of two or more
    code points always qualifies, and a single code point qualifies exactly
    when it needs four UTF-8 bytes (a supplementary-plane character).
    """
    c = _as_col(c)
    return (F.length(c) > 1) | (F.octet_length(c) == 4)


def split_pieces(c: Column | str) -> Column:
    """All pieces of a line, empty ones included."""
    return F.split(_as_col(c), TOKEN_SEPARATORS)


def kept_tokens(c: Column | str) -> Column:
    """Array of the kept tokens of a line, in line order."""
    return F.filter(split_pieces(c), is_kept_token)
