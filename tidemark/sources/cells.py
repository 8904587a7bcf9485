"""Catalog-driven projection of wide-column tables.

A wide-column table is stored as one row per cell: ``rowkey, cf, qualifier,
ts, value``.  A catalog maps output columns to the row key or to a
``(family, qualifier)`` cell, in the JSON shape used by Spark's HBase
connectors::

    {"table": {"namespace": "default", "name": "entries", "tableCoder": "PrimitiveType"},
     "rowkey": "key",
     "columns": {"pk": {"cf": "rowkey", "col": "key", "type": "string"},
                 "postcode": {"cf": "atts", "col": "postcode", "type": "string"}}}

The newest version (largest ``ts``) of each cell wins; a missing cell is null.
Projection is one ``groupBy(rowkey)`` with a ``max_by`` per column over only
the mapped cells (the cell filter reaches the Parquet scan).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Catalog:
    name: str
    key_column: str
    cells: tuple[tuple[str, str, str], ...]  # (output column, family, qualifier)

    @staticmethod
    def parse(text: str) -> "Catalog":
        spec = json.loads(text)
        key_col, cells = None, []
        for out, c in spec["columns"].items():
            if c.get("type", "string") != "string":
                raise ValueError(f"column {out}: only string cells are supported")
            if c["cf"] == "rowkey":
                key_col = out
            else:
                cells.append((out, c["cf"], c["col"]))
        if key_col is None:
            raise ValueError("catalog maps no column to the row key")
        return Catalog(spec["table"]["name"], key_col, tuple(cells))

    def to_json(self) -> str:
        cols = {self.key_column: {"cf": "rowkey", "col": "key", "type": "string"}}
        for out, cf, q in self.cells:
            cols[out] = {"cf": cf, "col": q, "type": "string"}
        return json.dumps(
            {"table": {"namespace": "default", "name": self.name, "tableCoder": "PrimitiveType"},
             "rowkey": "key", "columns": cols}
        )


ENTRIES_CATALOG = Catalog("entries", "pk", (("postcode", "atts", "postcode"), ("price", "values", "price")))
# The postcode of a postcodes row is stored in the address:county cell.
POSTCODES_CATALOG = Catalog(
    "postcodes", "pk",
    (("postcode", "address", "county"), ("latitude", "coords", "lat"), ("longitude", "coords", "long")),
)
POSTCODE_DISTRICTS_CATALOG = Catalog(
    "postcodes", "pk", (("postcode", "address", "county"), ("district", "address", "district"))
)


def _is(cf: str, q: str):
    return (F.col("cf") == cf) & (F.col("qualifier") == q)


def project(cells: DataFrame, catalog: Catalog, as_of_ms: int | None = None) -> DataFrame:
    """One row per row key with at least one mapped cell; columns in catalog order.

    ``as_of_ms`` keeps only cell versions with ``ts <= as_of_ms`` (a snapshot).
    """
    wanted = reduce(lambda a, b: a | b, [_is(cf, q) for _, cf, q in catalog.cells])
    mapped = cells.where(wanted)
    if as_of_ms is not None:
        mapped = mapped.where(F.col("ts") <= F.lit(as_of_ms))
    aggs = [
        F.max_by("value", F.when(_is(cf, q), F.col("ts"))).alias(out) for out, cf, q in catalog.cells
    ]
    return mapped.groupBy(F.col("rowkey").alias(catalog.key_column)).agg(*aggs)
