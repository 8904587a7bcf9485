"""Tables built up load by load.

Each load is written to ``<table>/load=<name>``.  Repeating a load replaces its own rows and
touches no other load, so a failed or repeated run neither loses nor doubles rows, and the cost
of a load does not depend on what the table already holds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_path(table: str, load: str) -> str:
    """The folder of one load; its name may hold letters, digits, ``.``, ``_`` and ``-``."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", load):
        raise ValueError(f"not a usable name for a load: {load!r}")
    return f"{table.rstrip('/')}/load={load}"


def write_load(rows: DataFrame, table: str, load: str, partition_by: tuple[str, ...] = ()) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(load_path(table, load))


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all loads.  With the schema given, a table whose loads are all empty can be read too."""
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
