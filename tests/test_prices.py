import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.postcodes import well_formed_postcode
from tidemark.operators import prices as P
from tidemark.plans.jobs import street_average_price_job
from tidemark.plans.prices import merge_load

from frames import rows

UTC = dt.timezone.utc
SALE = (
    "id long, transaction_id string, price long, date_of_transfer timestamp, postcode string, property_type string, "
    "paon string, saon string, street string, town_city string, district string, county string, record_status string"
)


# Sales below are made up for the test.
def sale(i, tx, price, day, postcode="CM2 0AA", street="HIGH ST", status="A", district="D1", paon="1", town="T"):
    return (i, tx, price, dt.datetime.fromisoformat(day).replace(tzinfo=UTC), postcode, "D", paon, None, street, town, district, "C1", status)


def test_merge_largest_id_decides(spark):
    data = [
        sale(1, "t1", 100, "2020-01-01"),
        sale(2, "t1", 150, "2020-01-01", status="C"),
        sale(3, "t2", 200, "2020-01-01"),
        sale(4, "t2", 200, "2020-01-01", status="D"),
        sale(5, "t3", 300, "2020-01-01", status="D"),
        sale(6, "t3", 310, "2020-01-01", status="A"),
        sale(7, "t4", 400, "2020-01-01"),
        sale(8, "t4", 400, "2020-01-01"),
    ]
    cur = rows(P.merge_current(spark.createDataFrame(data, SALE)), "transaction_id", "last_id", "price")
    assert cur == [("t1", 2, 150), ("t3", 6, 310), ("t4", 8, 400)]


def test_loads_of_changes_add_up_to_one_load_of_all(spark, tmp_dir):
    first = [sale(i, f"t{i}", 100 + i, "2020-01-01") for i in range(20)] + [sale(90, "late", 1, "2020-01-01", status="D")]
    second = [
        sale(30, "t1", 500, "2020-01-01", status="C"),
        sale(31, "t2", 0, "2020-01-01", status="D"),
        sale(32, "new", 7, "2020-01-01"),
        sale(33, "late", 8, "2020-01-01"),
    ]
    one, two, both = (spark.createDataFrame(d, SALE) for d in (first, second, first + second))
    assert merge_load(spark, one, f"{tmp_dir}/sales", "one").count() == 20
    want = rows(P.merge_current(both))
    assert len(want) == 20
    assert rows(merge_load(spark, two, f"{tmp_dir}/sales", "two")) == want
    assert rows(merge_load(spark, two, f"{tmp_dir}/sales", "two")) == want


def test_postcode_normalization(spark):
    cases = [("cm2 0aa", "CM2 0AA"), (" CM20AA ", "CM2 0AA"), ("SW1A1AA", "SW1A 1AA"), ("CM2  0AA", "CM2 0AA"),
             ("CM2", None), ("12345", None), ("C 0AA", None), ("", None), (None, None), ("EC1A 1BB", "EC1A 1BB")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "p string")
    got = [r[0] for r in df.select(well_formed_postcode("p")).collect()]
    assert got == [b for _, b in cases]


def test_validation_reasons(spark):
    data = [sale(1, "a", None, "2020-01-01"), sale(2, "b", 5, "2020-01-01", postcode="bad"), sale(3, "c", 5, "2020-01-01", postcode="cm20aa")]
    got = rows(P.validation(spark.createDataFrame(data, SALE)))
    assert got == [(1, "CM2 0AA", "null_price"), (2, None, "bad_postcode"), (3, "CM2 0AA", None)]


def test_median_rolling_and_yoy(spark):
    data = [
        sale(1, "a", 100, "2020-01-15"), sale(2, "b", 300, "2020-03-02"), sale(3, "c", 200, "2020-04-30"),
        sale(4, "d", 1000, "2021-01-01"), sale(5, "e", None, "2020-01-20"),
    ]
    cur = P.merge_current(spark.createDataFrame(data, SALE))
    assert rows(P.median_by_district(cur)) == [("D1", 4, 250.0)]
    roll = {r.month: (r.sales_3m, r.avg_3m) for r in P.rolling_3m(cur).collect()}
    assert roll == {
        dt.date(2020, 1, 1): (1, 100.0), dt.date(2020, 3, 1): (2, 200.0),
        dt.date(2020, 4, 1): (2, 250.0), dt.date(2021, 1, 1): (1, 1000.0),
    }
    yoy = {r.year: (r.avg_price, r.pct_change) for r in P.yoy_change(cur).collect()}
    assert yoy[2020] == (200.0, None) and yoy[2021] == (1000.0, 400.0)
    monthly = {r.month: (r.sales, r.avg_price) for r in P.monthly_by_district(cur).collect()}
    assert monthly[dt.date(2020, 1, 1)] == (2, 100.0)


def test_top_streets_and_repeat_sales(spark):
    data = [sale(i, f"t{i}", 100 * i, "2020-01-01", street=s) for i, s in enumerate(["a st", "A ST ", "A ST", "A ST", "a st", "B ST"], 1)]
    data += [sale(10, "r1", 50, "2019-01-01", street="B ST", paon="9"), sale(11, "r2", 70, "2022-01-01", street=" b st", paon="9", postcode="cm2 0aa")]
    cur = P.merge_current(spark.createDataFrame(data, SALE))
    assert rows(P.top_streets_by_price(cur, k=5, min_sales=5)) == [("T", 1, "A ST", 5, 300.0)]
    rep = rows(P.repeat_sales(cur), "postcode", "paon", "street", "sales", "first_price", "last_price")
    assert ("CM2 0AA", "9", "B ST", 2, 50, 70) in rep


def test_grid_floor_is_exact_and_smallest_pk_wins(spark):
    pcs = spark.createDataFrame(
        [("p2", "CM2 0AA", "51.29", "-0.31"), ("p1", "CM2 0AA", "10.0", "10.0"), ("p3", "CM2 0AB", "x", "1"), ("p4", "CM2 0AC", "51.2", None)],
        "pk string, postcode string, latitude string, longitude string",
    )
    cur = P.merge_current(spark.createDataFrame([sale(1, "a", 10, "2020-01-01"), sale(2, "b", 20, "2020-01-01", postcode="cm2 0ab")], SALE))
    assert rows(P.grid_summary(cur, pcs)) == [(10.0, 10.0, 1, 10.0)]
    cur2 = P.merge_current(spark.createDataFrame([sale(1, "a", 10, "2020-01-01")], SALE))
    pcs2 = pcs.where(F.col("pk") != "p1")
    assert rows(P.grid_summary(cur2, pcs2)) == [(51.2, -0.4, 1, 10.0)]
    fine = spark.createDataFrame([("p9", "CM2 0AA", "51.19999999", "-0.00000001")], "pk string, postcode string, latitude string, longitude string")
    assert rows(P.grid_summary(cur2, fine)) == [(51.1, -0.1, 1, 10.0)]


def test_street_average_job_writes_sorted_csv_with_header(spark, tmp_dir):
    data = [(1, "CM2 0AA", "HIGH ST", 100000), (2, "CM2 0AB", "HIGH ST", 200001), (3, "CM20 1AA", "MILL LN", 300000),
            (4, "CM2 9ZZ", None, 50000), (5, "CM2 0AA", "HIGH ST", None), (6, "CM1 1AA", "HIGH ST", 900000),
            (7, "cm2 0aa", "HIGH ST", 1), (8, None, "MILL LN", 7)]
    df = spark.createDataFrame(data, "id int, postcode string, street string, price long")
    out = f"{tmp_dir}/avg"
    street_average_price_job(df, out)
    import glob

    parts = glob.glob(f"{out}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.read().splitlines() == ["street,avg(price)", ",50000.0", "HIGH ST,150000.5", "MILL LN,300000.0"]
    import pytest

    with pytest.raises(Exception):
        street_average_price_job(df, out)


def test_jdbc_reader_splits_on_id_and_pushes_the_prefix(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from tidemark.sources import jdbc

    calls = []
    # A stand-in for the database: records each JDBC read and serves local rows.
    rows_ = spark.createDataFrame([(1, "CM2 0AA"), (5, "CM20 1AB"), (9, "cm2 0aa"), (12, None)], "id long, postcode string")

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(1, 12)], "lo long, hi long")
        return rows_

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = jdbc.prefix_scan(jdbc.read_partitioned(spark, "jdbc:test", "price_paid", {"user": "u"}, num_partitions=4), "postcode", "CM2")
    assert sorted(r.id for r in df.collect()) == [1, 5]
    assert calls[0]["table"] == '(SELECT MIN("id") AS lo, MAX("id") AS hi FROM price_paid) b'
    assert calls[1] == dict(url="jdbc:test", table="price_paid", column="id", lower=1, upper=13, parts=4)
