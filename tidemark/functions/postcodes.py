"""UK-style postcode normalization.

Normalizing trims surrounding white space, upper-cases and removes spaces, then
puts one space before the last three characters.  A normalized postcode is well
formed when it is one or two letters, a digit, an optional letter or digit, a
space, a digit and two letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\z"


def normalized_postcode(c: Column | str) -> Column:
    """Normalized form of a postcode (not checked for shape); null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    squeezed = F.replace(F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), F.lit(" "), F.lit(""))
    n = F.length(squeezed)
    head = F.substr(squeezed, F.lit(1), F.greatest(n - 3, F.lit(0)))
    tail = F.substr(squeezed, F.greatest(n - 2, F.lit(1)), F.lit(3))
    return F.concat(head, F.lit(" "), tail)


def well_formed_postcode(c: Column | str) -> Column:
    """Normalized postcode when well formed, else null."""
    norm = normalized_postcode(c)
    return F.when(norm.rlike(WELL_FORMED_POSTCODE), norm)
