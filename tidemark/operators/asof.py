"""As-of join: each row with the newest value known at its time.

Both sides are merged in blocks of time and scanned in order, so that no key and no stretch
of time gathers in one task, even if all values belong to one series.  What a block can't see, the
newest value of earlier blocks, comes from a summary with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

BLOCK_SECONDS = 300


def join_as_of(rows: DataFrame, values: DataFrame, time: str, value_time: str, order: tuple[str, ...] = (), block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """All columns of ``rows`` and, from ``values``, those of the newest one not later than ``time``.

    Of values with the same ``value_time``, the last by ``order`` counts.  Columns of ``values`` are null if none is early
    enough or ``time`` is null; values without a time are never current.  The two sides may share no column name.
    """
    at, kind = F.unix_micros("_at"), "struct<{}>"
    row_type, value_type = (kind.format(",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in df.schema)) for df in (rows, values))
    rank = F.struct(F.unix_micros(value_time).alias("_us"), *order)
    rank_type = values.select(rank.alias("r")).schema["r"].dataType.simpleString()
    left = rows.select(F.struct("*").alias("_row"), F.lit(None).cast(value_type).alias("_value"), F.lit(None).cast(rank_type).alias("_rank"), F.col(time).alias("_at"))
    right = values.where(F.col(value_time).isNotNull()).select(
        F.lit(None).cast(row_type).alias("_row"), F.struct("*").alias("_value"), rank.alias("_rank"), F.col(value_time).alias("_at"))
    merged = materialize(left.unionByName(right).withColumn("_block", F.floor(at / F.lit(block_seconds * 1_000_000))))

    newest = merged.where("_block is not null").groupBy("_block").agg(F.max_by("_value", "_rank").alias("_newest"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    known = newest.select("_block", F.last("_newest", ignorenulls=True).over(earlier).alias("_known"))

    # Values come before the rows of the same instant.
    so_far = Window.partitionBy("_block").orderBy("_at", F.col("_row").isNotNull(), "_rank").rowsBetween(Window.unboundedPreceding, 0)
    scanned = merged.where("_block is not null").withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_row is not null")
    found = scanned.join(known, "_block", "left").select("_row", F.coalesce("_value", "_known").alias("_value"))
    untimed = merged.where("_block is null and _row is not null").select("_row", "_value")
    return found.unionByName(untimed).select("_row.*", "_value.*")
