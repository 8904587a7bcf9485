import json

from tidemark.operators import cells as C
from tidemark.plans.cells import apply_sales
from tidemark.sources.cells import ENTRIES_CATALOG, POSTCODES_CATALOG, Catalog, project

from frames import rows

CELLS = "rowkey string, cf string, qualifier string, ts long, value string"
ENTRIES = [
    ("e1", "atts", "postcode", 1, "CM2 0AA"), ("e1", "values", "price", 1, "90000"), ("e1", "values", "price", 2, "100000"),
    ("e1", "values", "price", 2, "100000"), ("e2", "atts", "postcode", 1, "CM2 0AA"), ("e3", "values", "price", 1, "5"),
    ("e4", "atts", "postcode", 1, "ZZ1 1ZZ"), ("e5", "atts", "street", 1, "ONLY UNMAPPED"),
]
POSTCODES = [
    ("p1", "address", "county", 1, "CM2 0AA"), ("p1", "coords", "lat", 1, "51.73"), ("p1", "coords", "long", 1, "0.47"),
    ("p2", "address", "county", 1, "CM2 0AA"), ("p3", "coords", "lat", 1, "50.00"), ("p3", "address", "district", 1, "X"),
]


def test_projection_newest_version_wins(spark):
    got = rows(project(spark.createDataFrame(ENTRIES, CELLS), ENTRIES_CATALOG))
    assert got == [("e1", "CM2 0AA", "100000"), ("e2", "CM2 0AA", None), ("e3", None, "5"), ("e4", "ZZ1 1ZZ", None)]
    snap = rows(project(spark.createDataFrame(ENTRIES, CELLS), ENTRIES_CATALOG, as_of_ms=1))
    assert ("e1", "CM2 0AA", "90000") in snap


def test_join_matches_every_entry_to_every_postcode_row(spark):
    j = C.wide_column_join(spark.createDataFrame(ENTRIES, CELLS), spark.createDataFrame(POSTCODES, CELLS))
    got = rows(j, "e_pk", "price", "p_pk", "latitude")
    assert got == [("e1", "100000", "p1", "51.73"), ("e1", "100000", "p2", None), ("e2", None, "p1", "51.73"), ("e2", None, "p2", None)]
    assert [r.e_pk for r in C.preview(j, 3).collect()] == ["e1", "e1", "e2"]
    s = {r.p_pk: (r.entries, r.avg_price) for r in C.postcode_price_summary(j).collect()}
    assert s == {"p1": (2, 100000.0), "p2": (2, 100000.0)}
    e = project(spark.createDataFrame(ENTRIES, CELLS), ENTRIES_CATALOG)
    p = project(spark.createDataFrame(POSTCODES, CELLS), POSTCODES_CATALOG)
    assert rows(C.entries_without_postcode(e, p), "pk") == [("e3",), ("e4",)]


def test_catalog_json_round_trip():
    spec = json.loads(ENTRIES_CATALOG.to_json())
    assert spec["columns"]["pk"]["cf"] == "rowkey"
    assert Catalog.parse(ENTRIES_CATALOG.to_json()) == ENTRIES_CATALOG


def test_cell_versions(spark):
    got = rows(C.cell_versions(spark.createDataFrame(ENTRIES, CELLS)), "rowkey", "qualifier", "ts", "version", "versions")
    assert ("e1", "price", 2, 1, 2) in got and ("e1", "price", 1, 2, 2) in got
    assert len(got) == 7


def test_sales_to_cells_delete_and_recreate(spark):
    data = [
        (1, "t", 100, "A1", "S1", "A"), (2, "t", None, "A2", None, "C"), (3, "u", 5, "B", "X", "A"),
        (4, "u", 6, "B", "X", "D"), (5, "v", 7, "C", "Y", "A"), (6, "v", 8, "C", "Y", "D"), (7, "v", None, "C2", None, "A"),
    ]
    df = spark.createDataFrame(data, "id long, transaction_id string, price long, postcode string, street string, record_status string")
    got = rows(C.live_cells(C.sale_rows(df)), "rowkey", "cf", "qualifier", "value")
    assert got == [
        ("t", "atts", "postcode", "A2"), ("t", "atts", "street", "S1"), ("t", "values", "price", "100"),
        ("v", "atts", "postcode", "C2"),
    ]


def test_loads_of_sales_add_up_to_one_load_of_all(spark, tmp_dir):
    schema = "id long, transaction_id string, price long, postcode string, street string, record_status string"
    first = [(1, "t", 100, "A1", "S1", "A"), (2, "u", 5, "B", "X", "A"), (3, "v", 7, "C", "Y", "A"), (6, "w", 1, "E", "Z", "D")]
    second = [(4, "t", 120, None, None, "C"), (5, "u", None, None, None, "D"), (7, "x", 9, "D", None, "A"), (0, "w", 1, "E", "Z", "A")]
    one, two, both = (spark.createDataFrame(d, schema) for d in (first, second, first + second))
    apply_sales(spark, one, f"{tmp_dir}/t", "one")
    want = rows(C.live_cells(C.sale_rows(both)))
    assert rows(apply_sales(spark, two, f"{tmp_dir}/t", "two")) == want
    assert rows(apply_sales(spark, two, f"{tmp_dir}/t", "two")) == want
    assert {r[0] for r in want} == {"t", "v", "x"}


def test_catalog_rejects_non_string_cells_and_needs_a_row_key():
    import pytest

    bad_type = {"table": {"name": "t"}, "rowkey": "key", "columns": {"pk": {"cf": "rowkey", "col": "key", "type": "string"},
                                                                     "n": {"cf": "a", "col": "n", "type": "int"}}}
    no_key = {"table": {"name": "t"}, "rowkey": "key", "columns": {"n": {"cf": "a", "col": "n", "type": "string"}}}
    with pytest.raises(ValueError):
        Catalog.parse(json.dumps(bad_type))
    with pytest.raises(ValueError):
        Catalog.parse(json.dumps(no_key))
