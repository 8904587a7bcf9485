"""Relational sources over JDBC, read in parallel over a numeric id range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """``min`` and ``max`` of ``column``, computed by the database in one small query."""
    q = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = spark.read.jdbc(url, f"({q}) b", properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_partitioned(
    spark: SparkSession, url: str, table: str, properties: dict, column: str = "id", num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries on ``column``.

    Filters and column selection applied to the result are pushed into each
    range query (``.explain()`` lists them under ``PushedFilters``).
    """
    lo, hi = id_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=properties
    )


def prefix_scan(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive, untrimmed).

    ``startswith`` is pushed down as ``LIKE 'prefix%'`` to JDBC and as a
    ``StringStartsWith`` filter to Parquet.
    """
    return df.where(F.col(column).startswith(prefix))
