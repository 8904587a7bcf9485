import datetime as dt
import random

import pandas as pd
import pytest

import brute
from frames import rows
from tidemark.operators.nearest import nearest_rows
from tidemark.operators.visitors import purchases_by_site, refused_requests, weekly_retention

START = dt.datetime(2025, 3, 3, 23, 50, tzinfo=dt.timezone.utc)
COLUMNS = "log_id long, ts timestamp, host string, path string, referer string"


def log(spark, records):
    """Typed records from (seconds after START, host, path, referer), and the same for pandas."""
    data = [(i, START + dt.timedelta(seconds=s), *rest) for i, (s, *rest) in enumerate(records)]
    frame = pd.DataFrame(data, columns=["log_id", "ts", "host", "path", "referer"])
    frame["day"] = [r[1].date() for r in data]
    return spark.createDataFrame(data, COLUMNS), frame


def test_rate_limit_over_hours_and_midnight(spark):
    random.seed(4)
    at, records = 0, []
    for _ in range(4000):  # busy for hours, with pauses just below and above the time that fills the credit
        at += random.choice([0, 0, 0, 1, 2, 6, 7, 12]) if random.random() < 0.99 else random.choice([119, 120, 121, 4000])
        records.append((at, random.choice(["busy", "busy", "busy", "calm"]), "/", None))
    df, frame = log(spark, records + [(5, None, "/", None)])
    got = rows(refused_requests(df))
    assert got == sorted(brute.refusals(frame), key=repr)
    assert sum(r[3] for r in got) > 100


def test_purchase_is_credited_to_latest_outside_site(spark):
    # Made-up visits.
    day = 86400
    buy = lambda t, host: [(t, host, "/product/1", None), (t + 1, host, "/cart", None), (t + 2, host, "/checkout/pay?x=1", None), (t + 3, host, "/checkout", None)]
    df, frame = log(spark, [
        (0, "a", "/", "HTTPS://me:pw@Search.Test:8080/q?x"), *buy(5, "a"), (9, "a", "/", "http://late.test/"),
        (0, "b", "/", "https://old.test"), *buy(30 * day - 2, "b"),
        (0, "c", "/", "https://older.test"), *buy(30 * day - 1, "c"),
        *buy(0, "d"), (1, "d", "/", "https://shop.example.test/x"), (1, "d", "/", "http:///x"),
        (0, "e", "/cart", "https://x.test/"), (1, "e", "/product/2", None), (2, "e", "/checkout", None),
        (0, None, "/product/2", "https://x.test/"),
    ])
    got = rows(purchases_by_site(df, "shop.example.test"))
    assert got == sorted(brute.attribution(frame), key=repr)
    assert {(r[1], r[2]) for r in got} == {("search.test", 1), ("old.test", 1), (None, 1)}


def test_retention_fills_weeks_without_visitors(spark):
    week = 7 * 86400
    df, frame = log(spark, [(0, "a", "/", None), (0, "a", "/", None), (3 * week, "a", "/", None), (week, "b", "/", None), (9 * week, None, "/", None)])
    got = rows(weekly_retention(df))
    assert got == sorted(brute.retention(frame), key=repr)
    assert [r[2] for r in sorted(got)] == [1, 0, 0, 1, 1, 0, 0]


def spots(kind):
    random.seed(7)
    if kind == "town and country":
        town = [(51.5 + random.gauss(0, 0.003), random.gauss(0, 0.003)) for _ in range(500)]
        return town + [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(150)]
    if kind == "edges":
        return [(lat, lon) for lat in (-90, 89.9999, 90, 0) for lon in (-180, -179.9999, 0, 90, 179.9999, 180)]
    if kind == "one spot":
        return [(1.0, 1.0)] * 60 + [(1.0, 1.00001)] * 5 + [(1.0, 1.0001), (-40.0, 100.0)]
    return [(1.0, 2.0)] * int(kind)


@pytest.mark.parametrize("kind", ["town and country", "edges", "one spot", "0", "1", "4"])
def test_nearest_rows(spark, kind):
    placed = [(f"p{i:04}", float(lat), float(lon)) for i, (lat, lon) in enumerate(spots(kind))]
    odd = [("none", None, 1.0), ("far", 91.0, 0.0), ("nan", float("nan"), 0.0), (None, 1.0, 1.0)]
    got = rows(nearest_rows(spark.createDataFrame(placed + odd, "id string, lat double, lon double"), 10))
    assert got == sorted(brute.nearest(placed, 10), key=repr)
