"""Operators over wide-column cell tables (``rowkey, cf, qualifier, ts, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.cells import ENTRIES_CATALOG, POSTCODES_CATALOG, project

_DIGITS = r"^[0-9]+\z"


def cell_versions(cells: DataFrame) -> DataFrame:
    """Every distinct stored version with ``version`` (1 = newest) and ``versions`` per cell.

    One shuffle on the cell coordinates: repeated copies of a version sit next
    to each other in the window's order and are dropped there, so each window
    holds one cell's versions only.
    """
    cell = Window.partitionBy("rowkey", "cf", "qualifier")
    newest_first = cell.orderBy(F.desc("ts"))
    ranked = (
        cells.withColumn("version", F.dense_rank().over(newest_first))
        .withColumn("_prev", F.lag("ts").over(newest_first))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("ts")))
    )
    return ranked.select(
        "rowkey", "cf", "qualifier", "ts", "value",
        F.col("version").cast("int").alias("version"),
        F.max("version").over(cell).cast("int").alias("versions"),
    )


def join_entries_postcodes(entries: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Inner join of projected entries and postcodes on the exact postcode text.

    No broadcast is forced: adaptive execution turns the join into a broadcast
    join only when the postcode side measures small at run time, and splits a
    postcode that holds a large share of the entries (skew join).
    """
    e = entries.select(F.col("pk").alias("e_pk"), F.col("postcode").alias("e_postcode"), "price")
    p = postcodes.select(
        F.col("pk").alias("p_pk"), F.col("postcode").alias("p_postcode"), "latitude", "longitude"
    )
    return e.join(p, F.col("e_postcode") == F.col("p_postcode"), "inner").select(
        "e_pk", "e_postcode", "price", "p_pk", "p_postcode", "latitude", "longitude"
    )


def wide_column_join(entry_cells: DataFrame, postcode_cells: DataFrame) -> DataFrame:
    return join_entries_postcodes(project(entry_cells, ENTRIES_CATALOG), project(postcode_cells, POSTCODES_CATALOG))


def preview(joined: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (e_pk, p_pk): a top-n sort, each task keeping only n rows."""
    return joined.orderBy("e_pk", "p_pk").limit(n)


def entries_without_postcode(entries: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Entries whose postcode is null or equals no postcode of the postcodes table.

    A left anti join: repeated postcodes on the right never multiply rows, so
    no de-duplication (and no extra shuffle) is needed.
    """
    known = postcodes.where(F.col("postcode").isNotNull()).select("postcode")
    return entries.join(known, "postcode", "left_anti").select("pk", "postcode", "price")


def postcode_price_summary(joined: DataFrame) -> DataFrame:
    """Per postcode row: pairs joined to it and the mean of the all-digit prices."""
    numeric = F.when(F.col("price").rlike(_DIGITS), F.col("price").cast("double"))
    return joined.groupBy("p_pk").agg(
        F.first("p_postcode").alias("postcode"),
        F.first("latitude").alias("latitude"),
        F.first("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("entries"),
        F.avg(numeric).alias("avg_price"),
    )


# The cells that a sale record puts: column family, qualifier and the record's field.
SALE_CELLS = (("atts", "postcode", "postcode"), ("values", "price", "price"), ("atts", "street", "street"))


def _merged_rows(rows: DataFrame) -> DataFrame:
    """Per row key the last delete and, for each cell, the latest put."""
    latest = [F.max(c).alias(c) for c in ("deleted_at", *[field for _, _, field in SALE_CELLS])]
    return rows.groupBy("rowkey").agg(*latest)


def sale_rows(sales: DataFrame) -> DataFrame:
    """What sale records do to each row: ``rowkey, deleted_at`` and one ``(ts, value)`` per cell.

    A/C records put ``atts:postcode``, ``values:price`` and ``atts:street`` (null fields are not
    put); a D record deletes the whole row.  ``ts`` is the record's id, so versions grow with it.
    One aggregate per row key, combined before the shuffle.
    """
    is_put = F.col("record_status").isin("A", "C")
    puts = [
        F.when(is_put & F.col(field).isNotNull(), F.struct(F.col("id").alias("ts"), F.col(field).cast("string").alias("value"))).alias(field)
        for _, _, field in SALE_CELLS
    ]
    deleted_at = F.when(F.col("record_status") == "D", F.col("id")).alias("deleted_at")
    touched = sales.where(is_put | (F.col("record_status") == "D"))
    return _merged_rows(touched.select(F.col("transaction_id").alias("rowkey"), deleted_at, *puts))


def live_cells(rows: DataFrame) -> DataFrame:
    """``rowkey, cf, qualifier, value, ts`` of the cells put after their row's last delete.

    ``rows`` holds the :func:`sale_rows` of any number of loads, in any order.
    """
    cells = [
        F.struct(F.lit(cf).alias("cf"), F.lit(qualifier).alias("qualifier"), F.col(f"{field}.value").alias("value"), F.col(f"{field}.ts").alias("ts"))
        for cf, qualifier, field in SALE_CELLS
    ]
    alive = F.col("ts").isNotNull() & (F.col("deleted_at").isNull() | (F.col("ts") > F.col("deleted_at")))
    exploded = _merged_rows(rows).select("rowkey", "deleted_at", F.inline(F.array(*cells)))
    return exploded.where(alive).drop("deleted_at")
