import datetime as dt
import json
import os
import random

import pytest

from tidemark.operators import graph as G
from tidemark.operators import logs as L
from tidemark.plans.jobs import log_daily_report_job
from tidemark.plans.logs import REQUESTS_PER_METHOD_SQL, ingest, query_view, referrer_edges
from tidemark.sinks.files import read_csv

from frames import rows

UTC = dt.timezone.utc

# Made up for the test: well-formed, mis-shaped and impossible access-log times.
SAMPLE_TIMES = [
    ("17/May/2015:08:05:32 +0000", dt.datetime(2015, 5, 17, 8, 5, 32)),
    ("17/may/2015:08:05:32 +0000", dt.datetime(2015, 5, 17, 8, 5, 32)),
    ("17/May/2015:23:30:00 -0200", dt.datetime(2015, 5, 18, 1, 30)),
    ("01/Jan/2016:00:30:00 +0100", dt.datetime(2015, 12, 31, 23, 30)),
    ("7/May/2015:08:05:32 +0000", None),
    ("17/May/2015:08:05:32 +0000 x", None),
    (" 17/May/2015:08:05:32 +0000", None),
    ("31/Feb/2015:08:05:32 +0000", None),
    ("2015-05-17T08:05:32Z", None),
    ("junk", None),
    (None, None),
]


def lines(spark, texts):
    data = [(i + 1, "web-000/access-2015-05-17.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "log_id long, source string, line_no long, line string")


def obj_lines(times):
    return [json.dumps({"time": t, "host": "h", "method": "GET"}) for t in times]


def test_strict_time_rule_and_daily_counts(spark):
    df = lines(spark, obj_lines([t for t, _ in SAMPLE_TIMES]))
    got = {r.log_id: r.timestamp for r in L.log_timestamps(df).collect()}
    for i, (_, want) in enumerate(SAMPLE_TIMES):
        assert got[i + 1] == want, SAMPLE_TIMES[i]
    counts = set(rows(L.daily_counts(L.with_timestamp(df))))
    assert counts == {(2015, 5, 17, 2), (2015, 5, 18, 1), (2015, 12, 31, 1), (None, None, None, 7)}


def test_scan_keeps_non_objects_as_corrupt(spark):
    # Made up for the test: valid, truncated and non-JSON log lines.
    texts = [
        '{"time":"x","status":200,"bytes":"-","host":"a"}',
        '{"status":"404","bytes":12}',
        "[1,2]",
        '{"time":"x"} trailing',
        '{"time": "cut',
        '10.0.0.1 - - [17/May/2015:08:05:32 +0000] "GET / HTTP/1.1" 200 5',
        "   ",
        "",
    ]
    got = {r.log_id: r for r in L.json_log_scan(lines(spark, texts)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert (got[1].status, got[1].bytes, got[1].host, got[1].corrupt) == ("200", "-", "a", None)
    assert (got[2].status, got[2].bytes, got[2].time) == ("404", "12", None)
    for i in (3, 4, 5, 6):
        assert got[i].corrupt == texts[i - 1] and got[i].host is None


def test_quarantine_and_typed_ingest(spark):
    good = '{"time":"17/May/2015:08:05:32 +0000","host":"h1","status":"503","bytes":"-","user":"u"}'
    num = '{"time":"17/May/2015:09:05:32 +0000","host":"h1","status":200,"bytes":120}'
    odd = '{"time":"17/May/2015:10:05:32 +0000","host":"h2","status":"-5","bytes":1.5}'
    texts = [good, num, '{"time":"junk"}', '{"host":"x"}', "not json", "  ", odd]
    df = lines(spark, texts)
    q = rows(L.log_quarantine(df), "log_id", "reason")
    assert q == [(3, "bad_time"), (4, "bad_time"), (5, "not_json")]
    ing = {r.log_id: r for r in L.log_ingest(df).collect()}
    assert set(ing) == {1, 2, 7}
    assert (ing[1].status, ing[1].bytes, ing[1].user, ing[1].day) == (503, None, "u", dt.date(2015, 5, 17))
    assert (ing[2].status, ing[2].bytes, ing[2].user) == (200, 120, None)
    assert (ing[7].status, ing[7].bytes) == (None, None)
    rate = rows(L.error_rate_daily(L.log_ingest(df)))
    assert rate == [(dt.date(2015, 5, 17), 3, 1, 1 / 3)]


def test_arrival_lag_by_server_and_day(spark):
    data = [
        (1, "web-001/access-2015-05-18.json", 1, obj_lines(["17/May/2015:23:30:00 +0000"])[0]),
        (2, "web-001/access-2015-05-18.json", 2, obj_lines(["18/May/2015:00:30:00 +0200"])[0]),
        (3, "web-002/access-2015-05-18.json", 1, obj_lines(["18/May/2015:10:00:00 +0000"])[0]),
        (4, "web-002/access-2015-05-18.json", 2, obj_lines(["junk"])[0]),
        (5, "elsewhere.log", 1, obj_lines(["18/May/2015:10:00:00 +0000"])[0]),
    ]
    df = spark.createDataFrame(data, "log_id long, source string, line_no long, line string")
    got = rows(L.arrival_lag(L.classify(df)))
    assert got == [("web-001", dt.date(2015, 5, 18), 1, 2), ("web-002", dt.date(2015, 5, 18), 0, 1)]


def test_sql_view_runs_callers_statement(spark):
    df = lines(spark, ['{"method":"GET"}', '{"method":"get"}', '{"method":"GET"}', "bad", "{}"])
    got = rows(query_view(spark, L.json_log_scan(df), REQUESTS_PER_METHOD_SQL))
    assert set(got) == {("GET", 2), (None, 2), ("get", 1)}


def ingested(spark, events):
    data = [(i + 1, dt.datetime.fromisoformat(t).replace(tzinfo=UTC), h, p) for i, (t, h, p) in enumerate(events)]
    return spark.createDataFrame(data, "log_id long, ts timestamp, host string, path string")


def test_sessions_gap_rule_across_hour_chunks(spark):
    ev = [
        ("2025-01-01 00:50:00", "h", "/a"),
        ("2025-01-01 01:20:00", "h", "/b"),  # exactly 30 minutes later, next hour: same session
        ("2025-01-01 01:50:01", "h", "/c"),  # 30 min 1 s later: new session
        ("2025-01-01 01:50:01", "h", "/d"),  # equal time: same session
        ("2025-01-01 05:00:00", "h", "/e"),
        ("2025-01-01 00:00:00", "k", None),
        ("2025-01-01 00:10:00", None, "/x"),
    ]
    df = ingested(spark, ev)
    s = rows(L.sessions(df))

    def t(x):
        return dt.datetime.fromisoformat(x)

    assert s == sorted(
        [
            ("h", t("2025-01-01 00:50:00"), t("2025-01-01 01:20:00"), 2),
            ("h", t("2025-01-01 01:50:01"), t("2025-01-01 01:50:01"), 2),
            ("h", t("2025-01-01 05:00:00"), t("2025-01-01 05:00:00"), 1),
            ("k", t("2025-01-01 00:00:00"), t("2025-01-01 00:00:00"), 1),
        ],
        key=repr,
    )
    moves = rows(L.page_transitions(df))
    assert moves == sorted([("/a", "/b", 1), ("/c", "/d", 1)], key=repr)


def test_sliding_hits_window_membership(spark):
    ev = [(f"2025-01-01 00:0{m}:00", "h", "/") for m in (0, 4)] + [("2025-01-01 00:05:00", "h", "/")]
    got = rows(L.sliding_host_hits(ingested(spark, ev), threshold=2))
    starts = sorted(r[1].strftime("%H:%M") for r in got)
    assert starts == ["00:00", "00:01", "00:02", "00:03", "00:04"]
    assert all(r[2] == 2 for r in got)


def test_dedup_lines_keeps_smallest_id(spark):
    df = lines(spark, ["a", "b", "a", " ", "a "])
    assert rows(L.dedup_lines(df)) == [(1, "a", 2), (2, "b", 1), (5, "a ", 1)]


@pytest.mark.parametrize("bucketed", [True, False])
def test_pagerank_matches_power_iteration(spark, bucketed):
    import numpy as np

    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = dict(rows(G.pagerank(df, iterations=30, bucket_edges=bucketed)))
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    out = {n: sum(1 for a, _ in edges if a == n) for n in nodes}
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(30):
        new = np.zeros(len(nodes))
        for a, b in edges:
            new[idx[b]] += r[idx[a]] / out[a]
        dangling = sum(r[idx[n]] for n in nodes if out[n] == 0)
        r = 0.15 / len(nodes) + 0.85 * (new + dangling / len(nodes))
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-12


def test_referrer_edges_strip_query_and_self_edges(spark):
    data = [
        ("https://shop.example.test/a?x=1", "/b?y=2"),
        ("https://shop.example.test/a", "/b"),
        ("https://shop.example.test/c", "/c?z"),
        ("https://other.test/a", "/b"),
        (None, "/b"),
    ]
    df = spark.createDataFrame(data, "referer string, path string")
    assert rows(referrer_edges(df)) == [("/a", "/b")]


def test_ingest_keeps_earlier_loads_and_replaces_its_own(spark, tmp_dir):
    first = lines(spark, obj_lines(["17/May/2015:08:05:32 +0000", "18/May/2015:08:05:32 +0000"]) + ["bad"])
    late = lines(spark, obj_lines(["17/May/2015:23:05:32 +0000"]) + ["worse"])
    table, quarantine = f"{tmp_dir}/t", f"{tmp_dir}/q"
    assert ingest(spark, first, table, quarantine, "one").count() == 2
    want = rows(L.log_ingest(first.unionAll(late)))
    for _ in range(2):
        assert rows(ingest(spark, late, table, quarantine, "two")) == want
        assert {r.line for r in spark.read.parquet(quarantine).collect()} == {"bad", "worse"}
    nothing = ingest(spark, first.limit(0), f"{tmp_dir}/none", f"{tmp_dir}/none-q", "one")
    assert nothing.count() == 0


def test_traffic_anomalies_count_silent_hours_in_the_baseline(spark):
    import statistics

    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    counts = [2 if h % 2 == 0 else 0 for h in range(47)] + [40]
    data, i = [], 0
    for h, n in enumerate(counts):
        for k in range(n):
            i += 1
            data.append((i, base + dt.timedelta(hours=h, minutes=k), "h", "/"))
    df = spark.createDataFrame(data, "log_id long, ts timestamp, host string, path string")
    got = L.traffic_anomalies(df).collect()
    assert [(r.hour.hour + 24 * (r.hour.day - 1), r.requests) for r in got] == [(47, 40)]
    assert abs(got[0].mean_requests - statistics.mean(counts)) < 1e-9
    assert abs(got[0].std_requests - statistics.stdev(counts)) < 1e-9


def test_traffic_anomalies_of_new_hosts_and_silent_stretches(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    hours = [h for h in range(72) if h not in (40, 41, 42)]
    steady = [(base + dt.timedelta(hours=h, minutes=m), "steady") for h in hours for m in range(10)]
    burst = [(base + dt.timedelta(hours=30, seconds=k % 3600), "new") for k in range(5000)]
    quiet = [(base + dt.timedelta(hours=h), "quiet") for h in (0, 29, 71)]
    df = spark.createDataFrame(steady + burst + quiet, "ts timestamp, host string")
    got = {(r.host, r.hour.replace(tzinfo=UTC), r.hours, r.requests) for r in L.traffic_anomalies(df).collect()}
    assert got == {("new", base + dt.timedelta(hours=30), 1, 5000), ("steady", base + dt.timedelta(hours=40), 3, 0)}


def test_daily_report_exports_every_field(spark, tmp_dir):
    # Log lines made up for the test.
    texts = [
        '{"time": "17/May/2015:08:05:32 +0000", "status": 200, "new.field": " padded ", "h": {"x": [1]}}',
        '{"time": "17/May/2015:09:05:32 +0000", "status": 404, "Timestamp": 5, "mixed": 1}',
        '{"time": "18/May/2015:09:05:32 +0000", "mixed": "a\\nb"}',
        "broken",
    ]
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/log.json", "w") as out:
        out.write("\n".join(texts))
    log_daily_report_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    with open(f"{tmp_dir}/out/schema.txt") as file:
        names = [line.split(":")[0].strip("| -") for line in file.read().splitlines()[1:] if line]
    assert names == ["_corrupt_record", "Timestamp_", "h", "mixed", "new.field", "status", "time", "timestamp"]
    kinds = "c string, ts_ int, h string, mixed string, new string, status int, time string, timestamp timestamp"
    got = rows(read_csv(spark, f"{tmp_dir}/out/df2", kinds), "c", "ts_", "h", "mixed", "new", "status")
    assert got == sorted([
        (None, None, '{"x":[1]}', None, "padded", 200), (None, 5, None, "1", None, 404),
        (None, None, None, "a\nb", None, None), ("broken", None, None, None, None, None),
    ], key=repr)
    assert rows(read_csv(spark, f"{tmp_dir}/out/df3", "y int, m int, d int, n int")) == sorted(
        [(2015, 5, 17, 2), (2015, 5, 18, 1), (None, None, None, 1)], key=repr)


def test_only_one_json_object_per_line_is_accepted(spark):
    from tidemark.functions.jsonfields import parse_object

    lines = ['{"a": 1}', ' {"a": {"b": []}} ', '{"b": 1}', "{}\n", '{"a": 1} {"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1} junk }', '{"a": 1}]{}', "[1]", ""]
    lines += ["{'a': 1}", '{"b": "x\ty"}', '{"a": 01}', "{a: 1}", '{"b": tru}', '{"a": 1']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    for fields in (["a"], None):
        assert {r.i for r in df.where(parse_object("line", fields).isNotNull()).select("i").collect()} == {0, 1, 2, 3}


def test_last_value_of_a_repeated_key_counts(spark):
    texts = ['{"host":"h","time":"x","host":"g"}', '{"host":"a","headers":{"x":1,"x":2}}', '{"host":"a","host":null}']
    assert rows(L.json_log_scan(lines(spark, texts)), "log_id", "host", "corrupt") == [(1, "g", None), (2, "a", None), (3, None, None)]
    assert rows(L.field_types(lines(spark, texts[::2])), "field", "type", "filled") == [("host", "string", 1), ("time", "string", 1)]


def test_funnel_follows_steps_in_order_across_chunks(spark):
    rnd = random.Random(5)
    start = dt.datetime(2025, 1, 1, 20, tzinfo=UTC)
    pages = ["/product/1", "/product?x=1", "/cart", "/cart/add", "/checkout", "/checkout/pay?ok", "/products", "/Cart", None, "/"]
    data, want = [], {}
    for host in range(120):
        at, furthest, first = start, 0, start
        sessions = []
        for i in range(rnd.randint(1, 12)):
            gap = rnd.choice([0, 0, 1, 200, 1800, 1801])
            at += dt.timedelta(seconds=gap)
            if i and gap > 1800:
                sessions.append((first, furthest))
                first, furthest = at, 0
            elif not i:
                first = at
            path = rnd.choice(pages)
            data.append((f"h{host}", at, len(data), path))
            page = (path or "").split("?")[0]
            if furthest < 3 and (page + "/").startswith(("/product/", "/cart/", "/checkout/")[furthest]):
                furthest += 1
        for first, furthest in [*sessions, (first, furthest)]:
            for step in (1, 2, 3):
                want[first.date(), step] = want.get((first.date(), step), 0) + (furthest >= step)
    rnd.shuffle(data)
    got = L.purchase_funnel(spark.createDataFrame(data, "host string, ts timestamp, log_id long, path string"))
    assert {(r.day, r.step): r.sessions for r in got.collect()} == want
    assert min(want.values()) > 0


def test_field_types_merge_within_arrays_and_objects(spark):
    # Made-up lines with the cases that real logs rarely have.
    lines = [
        '{"a":1,"b":{"z":1,"a b":[1,2.5],"STRING":"x"},"c":[],"d":null,"e":1.0,"f":12345678901234567890,"A":true,"t`k":{"p`q":1}}',
        '{"a":null,"e":2,"c":[null],"b":{"z":"q"},"BIGINT: x":1,"g":[{"q":1},{"r":"s"}]}', '{"a":5} x', "{}", " ",
    ]
    got = {r.field: (r.type, r.filled) for r in L.field_types(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == {
        "a": ("bigint", 1), "A": ("boolean", 1), "b": ("struct<STRING:string,a b:array<double>,z:string>", 2), "c": ("array<string>", 2),
        "d": ("string", 0), "e": ("double", 2), "f": ("double", 1), "t`k": ("struct<p`q:bigint>", 1), "BIGINT: x": ("bigint", 1),
        "g": ("array<struct<q:bigint,r:string>>", 1), "_corrupt_record": ("string", 1),
    }
