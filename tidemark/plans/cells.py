"""Wide-column queries over the ``entry_cells`` and ``postcode_cells`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cells as C
from tidemark.operators.nearest import nearest_rows
from tidemark.session import read_table, scratch_path
from tidemark.sinks.loads import read_loads, write_load
from tidemark.sources.cells import ENTRIES_CATALOG, POSTCODES_CATALOG, project

# Instant of the entries snapshot: 2025-01-01 00:00:00 UTC in epoch milliseconds.
SNAPSHOT_AS_OF_MS = 1735689600000


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project(read_table(spark, tables_dir, "entry_cells"), ENTRIES_CATALOG)


def _postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project(read_table(spark, tables_dir, "postcode_cells"), POSTCODES_CATALOG)


def wide_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entries(spark, tables_dir)


def postcode_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _postcodes(spark, tables_dir)


def wide_column_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.join_entries_postcodes(_entries(spark, tables_dir), _postcodes(spark, tables_dir))


def join_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.preview(wide_column_join(spark, tables_dir))


def wide_column_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project(read_table(spark, tables_dir, "entry_cells"), ENTRIES_CATALOG, as_of_ms=SNAPSHOT_AS_OF_MS)


def cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cell_versions(read_table(spark, tables_dir, "entry_cells"))


def entries_without_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.entries_without_postcode(_entries(spark, tables_dir), _postcodes(spark, tables_dir))


def postcode_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.postcode_price_summary(wide_column_join(spark, tables_dir))


def nearest_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other postcodes of every postcode, however far away."""
    degrees = [F.col(name).try_cast("decimal(38,18)").alias(short) for name, short in (("latitude", "lat"), ("longitude", "lon"))]
    found = nearest_rows(_postcodes(spark, tables_dir).select(F.col("pk").alias("id"), *degrees), k=10)
    return found.select(F.col("id").alias("pk"), "rank", F.col("near_id").alias("near_pk"), "metres")


def apply_sales(spark: SparkSession, sales: DataFrame, table: str, load: str) -> DataFrame:
    """Apply one load of sale records to the cell table in folder ``table``; returns its current cells.

    Puts and deletes are ordered by record id, not by arrival: repeated and late loads are harmless.
    """
    rows = C.sale_rows(sales)
    write_load(rows, table, load)
    return C.live_cells(read_loads(spark, table, rows.schema))


def sales_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = read_table(spark, tables_dir, "price_paid")
    return apply_sales(spark, sales, f"{scratch_path(spark, 'sales_to_cells')}/entries", "first")


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
def _projection_sql(table: str, cells: dict[str, tuple[str, str]], where: str = "") -> str:
    picks = ", ".join(
        f"arg_max(value, ts) FILTER (WHERE cf = '{cf}' AND qualifier = '{q}') AS {col}" for col, (cf, q) in cells.items()
    )
    mapped = " OR ".join(f"(cf = '{cf}' AND qualifier = '{q}')" for cf, q in cells.values())
    extra = f" AND ({where})" if where else ""
    return f"SELECT rowkey AS pk, {picks} FROM {table} WHERE ({mapped}){extra} GROUP BY rowkey"


ENTRIES_SQL = _projection_sql("entry_cells", {"postcode": ("atts", "postcode"), "price": ("values", "price")})
POSTCODES_SQL = _projection_sql(
    "postcode_cells", {"postcode": ("address", "county"), "latitude": ("coords", "lat"), "longitude": ("coords", "long")}
)
SNAPSHOT_SQL = _projection_sql(
    "entry_cells", {"postcode": ("atts", "postcode"), "price": ("values", "price")}, f"ts <= {SNAPSHOT_AS_OF_MS}"
)

JOIN_SQL = f"""
SELECT e.pk AS e_pk, e.postcode AS e_postcode, e.price, p.pk AS p_pk, p.postcode AS p_postcode, p.latitude, p.longitude
FROM ({ENTRIES_SQL}) e JOIN ({POSTCODES_SQL}) p ON e.postcode = p.postcode
"""

ENTRIES_WITHOUT_POSTCODE_SQL = f"""
SELECT pk, postcode, price FROM ({ENTRIES_SQL}) e
WHERE postcode IS NULL OR postcode NOT IN (SELECT postcode FROM ({POSTCODES_SQL}) WHERE postcode IS NOT NULL)
"""

CELL_VERSIONS_SQL = """
SELECT rowkey, cf, qualifier, ts, value,
       CAST(row_number() OVER (PARTITION BY rowkey, cf, qualifier ORDER BY ts DESC) AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY rowkey, cf, qualifier) AS INTEGER) AS versions
FROM (SELECT DISTINCT ON (rowkey, cf, qualifier, ts) * FROM entry_cells)
"""
