"""Listings typed by hand, linked to the properties they are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_date
from tidemark.functions.postcodes import well_formed_postcode
from tidemark.session import materialize

MOST_EDITS = 3
PROPERTY = ("postcode", "street", "paon", "saon")


def compared(c: Column | str) -> Column:
    """An address part in upper case, with single spaces only inside; null if nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.upper(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    return F.when(text != "", text)


def without_spaces(c: Column | str) -> Column:
    return F.replace(compared(c), F.lit(" "), F.lit(""))


def _halves(text: Column) -> list[Column]:
    """Keys of which two texts share one if at most one edit tells them apart.

    An edit leaves the first or the last half of the longer text as it was.  So each text gives its halves
    both as the longer one (or one of two equally long ones) and as the shorter one.
    """
    keys = []
    for longer in (F.length(text), F.length(text) + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [F.concat_ws("|", longer, F.lit("first"), F.substring(text, F.lit(1), half)), F.concat_ws("|", longer, F.lit("last"), F.right(text, half))]
    return keys


def _with_keys(addresses: DataFrame) -> DataFrame:
    """One row per address and key.  With three edits in street and postcode together, one of the two has one at most."""
    number = F.to_json(F.struct("paon", "saon"))
    keys = [F.concat_ws("|", F.lit(part), number, half) for part in ("postcode", "street") for half in _halves(F.col(part))]
    return addresses.withColumn("key", F.explode(F.array(*keys)))


def match_properties(listings: DataFrame, current: DataFrame) -> DataFrame:
    """``listing_id, asking_price, postcode, street, edits, sold_price``: the property behind every listing.

    House number and flat must be equal.  ``edits`` are the letters to insert, delete or replace in street and postcode; the
    property with the fewest wins, ties going to the smallest postcode, then street, and more than three are no match.
    ``sold_price`` is that of the first sale on or after the day of the listing.

    Listings and properties meet by keys that typing errors leave alone, so each listing is compared with few properties.
    """
    typed = materialize(listings.select("listing_id", "asking_price", "listed_on", without_spaces("postcode").alias("postcode"),
                                        compared("street").alias("street"), compared("paon").alias("paon"), compared("saon").alias("saon")))
    sales = materialize(current.select(without_spaces(well_formed_postcode("postcode")).alias("postcode"), compared("street").alias("street"),
                                       compared("paon").alias("paon"), compared("saon").alias("saon"), "price", "date_of_transfer", "last_id")
                        .where("postcode is not null and street is not null"))
    wanted = _with_keys(typed.where("postcode is not null and street is not null").select("listing_id", *PROPERTY))
    known = _with_keys(sales.select(*PROPERTY).distinct()).select("key", *[F.col(c).alias(f"p_{c}") for c in PROPERTY])

    def distance(part: str) -> Column:
        d = F.levenshtein(F.col(part), F.col(f"p_{part}"), MOST_EDITS)  # -1 beyond
        return F.when(d < 0, MOST_EDITS + 1).otherwise(d)

    best = F.min(F.struct("edits", "p_postcode", "p_street")).alias("best")
    near = wanted.join(known, "key").withColumn("edits", distance("postcode") + distance("street")).where(F.col("edits") <= MOST_EDITS)
    matched = near.groupBy("listing_id").agg(best).select("listing_id", "best.edits", F.col("best.p_postcode").alias("postcode"), F.col("best.p_street").alias("street"))
    found = materialize(typed.drop("postcode", "street").join(matched, "listing_id", "left"))

    sale = sales.select(*[F.col(c).alias(f"s_{c}") for c in PROPERTY], "price", "date_of_transfer", "last_id")
    same = [F.col("postcode") == F.col("s_postcode"), F.col("street") == F.col("s_street"), *[F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in ("paon", "saon")]]
    later = found.join(sale, [*same, utc_date("date_of_transfer") >= F.col("listed_on")])
    first = later.groupBy("listing_id").agg(F.min_by("price", F.struct("date_of_transfer", "last_id")).alias("sold_price"))
    return found.join(first, "listing_id", "left").select("listing_id", "asking_price", "postcode", "street", F.col("edits").cast("int"), "sold_price")
