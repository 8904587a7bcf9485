"""As-of joins, open sessions and host streams on small made-up records."""

import datetime as dt
import random
import re

from frames import rows
from tidemark.operators import logs as L
from tidemark.operators.asof import join_as_of
from tidemark.sources.topics import RECORD_SCHEMA, stream_archive
from tidemark.streaming import hosts as H
from tidemark.streaming.runner import UNTIL_DONE, run_until_done, start_files

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_newest_value_with_ties_and_missing_times(spark):
    rnd = random.Random(3)
    times = [rnd.randint(0, 5000) for _ in range(300)]
    values = [(at(rnd.randint(1000, 4000)), rnd.randint(0, 3), str(i)) for i in range(80)] + [(None, 0, "never")]
    left = spark.createDataFrame([(i, at(t)) for i, t in enumerate(times)] + [(-1, None)], "i int, t timestamp")
    right = spark.createDataFrame(values, "since timestamp, part int, v string")
    got = {r.i: r.v for r in join_as_of(left, right, "t", "since", order=("part", "v"), block_seconds=60).collect()}
    known = sorted(v for v in values if v[0])
    assert got == {-1: None, **{i: next((v for since, _, v in reversed(known) if since <= at(t)), None) for i, t in enumerate(times)}}
    assert {r.v for r in join_as_of(left, right.where("false"), "t", "since").collect()} == {None}
    assert join_as_of(left.where("false"), right, "t", "since").count() == 0


def test_sessions_open_at_once(spark):
    visits = [("a", 0, 100), ("b", 100, 100), ("c", 101, 3600), ("d", 3600, 9000), ("e", 20_000, 20_000)]
    found = spark.createDataFrame([(h, at(a), at(b), 2) for h, a, b in visits], "host string, session_start timestamp, session_end timestamp, requests long")
    got = [((r.hour - dt.datetime(2025, 1, 1)).seconds, r.peak, (r.peak_at - dt.datetime(2025, 1, 1)).seconds) for r in L.concurrent_sessions(found).collect()]
    assert sorted(got) == [(0, 2, 100), (3600, 2, 3600), (7200, 1, 7200), (18_000, 1, 20_000)]
    assert L.concurrent_sessions(found.where("false")).count() == 0


def run(spark, folder, shares, job):
    """Feed shares of records one after the other, restarting the stream each time."""
    for i, share in enumerate(shares):
        data = [(k and bytearray(k), None, topic, 0, offset, at(t), 0) for topic, k, offset, t in share]
        spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(f"{folder}/in/{i}")
        rows = job(stream_archive(spark, f"{folder}/in", recursive=True))
        run_until_done(start_files(rows, f"{folder}/out", f"{folder}/checkpoint", trigger=UNTIL_DONE))
    return spark.read.schema(rows.schema).parquet(f"{folder}/out")


def test_records_match_across_topics_and_restarts(spark, tmp_dir):
    first = [("weblogs", b"h", 1, 100), ("stream1", b"h", 1, 40), ("stream1", b"h", 2, 39), ("stream1", b"g", 3, 100), ("weblogs", None, 2, 100)]
    second = [("stream1", b"h", 4, 160), ("weblogs", b"h", 1, 100), ("stream1", None, 5, 100), ("weblogs", b"g", 3, 10_000)]
    got = run(spark, tmp_dir, [first, second], H.weblogs_and_stream1)
    assert rows(got, "host", "weblogs_offset", "stream1_offset") == [("h", 1, 1), ("h", 1, 4)]


def test_records_of_a_busy_host_meet_only_those_close_in_time(spark, tmp_dir, capsys):
    # Every 50 seconds, over many spans of time and across their edges.
    records = [(topic, b"busy", i, 50 * i + shift) for i in range(60) for topic, shift in (("weblogs", 0), ("stream1", 10))]
    got = run(spark, tmp_dir, [records], H.weblogs_and_stream1)
    want = sorted(("busy", i, j) for i in range(60) for j in range(60) if abs(50 * i - 50 * j - 10) <= 60)
    assert sorted(tuple(r) for r in got.select("host", "weblogs_offset", "stream1_offset").collect()) == want
    H.weblogs_and_stream1(spark.read.parquet(f"{tmp_dir}/in/0")).explain()
    keys = re.search(r"Join \[(.*?)\], \[", capsys.readouterr().out).group(1)
    assert "key_0" in keys and "span_0" in keys


def test_alerts_only_for_gaps_that_stay(spark, tmp_dir):
    first = [("weblogs", b"h", 0, 0), ("weblogs", b"h", 1, 1800), ("weblogs", b"h", 2, 7200), ("weblogs", b"g", 3, 0), ("weblogs", b"g", 4, 1801)]
    late = [("weblogs", b"h", 5, 3600), ("weblogs", b"h", 6, 5400), ("weblogs", b"h", 0, 0)]
    end = [("weblogs", b"x", 9, 7 * 86_400)]
    got = run(spark, tmp_dir, [first, late, end], H.silent_hosts)
    found = sorted((r.host, (r.last_seen - dt.datetime(2025, 1, 1)).seconds, (r.alert_at - r.last_seen).seconds) for r in got.collect())
    assert found == [("g", 0, 1800), ("g", 1801, 1800), ("h", 7200, 1800)]
