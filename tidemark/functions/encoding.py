"""Decoding of binary message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(c: Column | str) -> Column:
    """UTF-8 text of bytes; invalid bytes become U+FFFD and null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(c.cast("string"))
