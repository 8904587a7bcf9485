import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators import topics as TP

from frames import rows

UTC = dt.timezone.utc
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def rec(topic, offset, key=b"k", value=b"v", partition=0, t="2025-01-01 00:00:00"):
    ts = dt.datetime.fromisoformat(t).replace(tzinfo=UTC)
    return (None if key is None else bytearray(key), None if value is None else bytearray(value), topic, partition, offset, ts, 0)


def test_decode_replaces_invalid_bytes_and_reads_listed_topics(spark):
    # Made up for the test: the bytes 41 FF are deliberately invalid UTF-8.
    data = [rec("test1", 0, b"1", b"Hello World"), rec("test2", 0, None, b"A\xff"), rec("test2", 0, None, b"A\xff"),
            rec("test2", 1, b"x", None), rec("other", 0)]
    got = rows(TP.batch_read(spark.createDataFrame(data, SCHEMA), " test1 , test2,"))
    assert got == sorted([("1", "Hello World"), (None, "A�"), ("x", None)], key=repr)


def test_compaction_and_offset_gaps(spark):
    data = [rec("t", 0, b"a", b"1"), rec("t", 3, b"a", b"2"), rec("t", 5, b"b", b"1"), rec("t", 7, b"b", None),
            rec("t", 7, b"b", None), rec("t", 8, None, b"z")]
    df = spark.createDataFrame(data, SCHEMA)
    assert rows(TP.compaction(df)) == [("t", 0, "a", "2", 3)]
    assert rows(TP.offset_gaps(df)) == [("t", 0, 0, 8, 5, 4)]


def test_top_keys_ranks_by_count_then_key(spark):
    data = [rec("t", i, k) for i, k in enumerate([b"b", b"a", b"b", b"c", b"a", b"d"])] + [rec("t", 0, b"b")]
    assert rows(TP.top_keys(spark.createDataFrame(data, SCHEMA), k=2)) == [("t", 1, "a", 2), ("t", 2, "b", 2)]


def test_late_records_prefix_max_crosses_blocks(spark):
    times = ["00:00:00", "00:30:00", "00:05:00", "00:19:59", "00:20:01", "00:40:00", "00:29:00", "00:29:00"]
    data = [rec("t", i, t=f"2025-01-01 {x}") for i, x in enumerate(times)] + [rec("t", 7, t="2025-01-01 00:29:00")]
    data += [rec("u", 0, partition=1, t="2025-01-01 01:00:00"), rec("u", 1, partition=1, t="2025-01-01 00:00:00")]
    df = spark.createDataFrame(data, SCHEMA)
    for block in (2, 3, 1 << 18):
        got = rows(TP.late_records(df, block=block), "topic", "offset", "lateness_seconds")
        assert got == [("t", 2, 1500.0), ("t", 3, 601.0), ("t", 6, 660.0), ("t", 7, 660.0), ("u", 1, 3600.0)], block


def test_partition_disorder_counts_records_behind(spark):
    times = ["00:00:00", "00:30:00", "00:05:00", "00:40:00", "00:39:00"]
    data = [rec("t", i, t=f"2025-01-01 {x}") for i, x in enumerate(times)] + [rec("t", 2, t="2025-01-01 00:05:00")]
    data.append(rec("u", 0, partition=3))
    got = rows(TP.partition_disorder(spark.createDataFrame(data, SCHEMA), block=2))
    assert got == [("t", 0, 5, 2, 1500.0), ("u", 3, 1, 0, 0.0)]


def test_metric_documents_fold_latest_value_per_key(spark):
    data = [
        rec("metrics", 1, b"a", b"1", t="2025-01-01 00:00:01"), rec("metrics", 2, b"b", b"x", t="2025-01-01 00:00:02"),
        rec("metrics", 3, b"a", b"2", t="2025-01-01 00:00:03"), rec("metrics", 4, None, b"z", t="2025-01-01 00:00:04"),
        rec("metrics", 5, b"a", b"9", t="2025-01-01 00:00:10"), rec("metrics", 6, b'q"\\', b"\n", t="2025-01-01 00:00:10"),
    ]
    docs = TP.metric_documents(spark.createDataFrame(data, SCHEMA))
    got = {r.batch_start.strftime("%S"): r.doc for r in docs.collect()}
    assert got == {"00": '{"a":"2","b":"x"}', "10": json.dumps({"a": "9", 'q"\\': "\n"}, separators=(",", ":"))}
    lines = TP.bulk_index_lines(docs).collect()
    assert {r.action for r in lines} == {'{"index":{"_index":"metrics"}}'}
    keyed = TP.bulk_index_lines(docs.withColumn("id", F.lit("x")), id_col="id").collect()
    assert {r.action for r in keyed} == {'{"index":{"_index":"metrics","_id":"x"}}'}


def test_log_events_require_utf8_object_and_time(spark):
    # Made up for the test: one good record, one with a corrupt trailing byte, one plain-text value.
    good = b'{"time":"17/May/2015:08:05:32 +0000","host":"h","path":"/","status":"200"}'
    data = [rec("stream1", 0, value=good), rec("weblogs", 0, value=b'{"time":"17/May/2015:08:05:32 +0000"}\xff'),
            rec("weblogs", 1, value=b"plain"), rec("weblogs", 2, value=None), rec("metrics", 0, value=good)]
    ev = TP.log_events(spark.createDataFrame(data, SCHEMA))
    ok = [(r.topic, r.offset, r.status) for r in ev.collect() if r.event_time is not None]
    assert ok == [("stream1", 0, 200)]


def test_topic_list_is_split_at_commas_and_trimmed():
    assert TP.parse_topic_list(" weblogs, stream1 ") == ["weblogs", "stream1"]
    assert TP.parse_topic_list("a,,b ,") == ["a", "b"]


def test_kafka_publish_requests_all_replica_acks(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tidemark.sinks.topics import write_topic

    seen = {}
    # A stand-in for the broker connection: records what the writer is asked to do.
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, f: seen.setdefault("format", f) and self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **o: seen.setdefault("options", o) and self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: seen.setdefault("saved", True))
    write_topic(spark.createDataFrame([("k", "v")], "key string, value string"), "weblogs", servers="broker:9092")
    assert seen["format"] == "kafka" and seen["saved"]
    assert seen["options"]["kafka.acks"] == "all" and seen["options"]["kafka.bootstrap.servers"] == "broker:9092"


def test_replay_sends_each_partition_in_order_over_a_secured_connection(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tidemark.plans.jobs import replay_job

    seen = {}
    # A stand-in for the broker connection, with a password made up for the test.
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, f: seen.setdefault("format", f) and self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **o: seen.setdefault("options", o) and self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: seen.setdefault("rows", self._df.collect()))
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    offsets = [5, 3, 9, 3, 400_000, 0]
    data = [(None, bytearray(f"{p}:{o}".encode()), "t", p, o, t - dt.timedelta(seconds=o), 0) for o in offsets for p in (0, 1)]
    replay_job(spark.createDataFrame(data, SCHEMA), "broker:9093", "SSL", "/keys/trust.jks", "made-up")
    assert seen["format"] == "kafka"
    expected = {
        "kafka.bootstrap.servers": "broker:9093", "kafka.acks": "all", "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.location": "/keys/trust.jks", "kafka.ssl.truststore.password": "made-up",
    }
    assert expected.items() <= seen["options"].items()
    for partition in (0, 1):
        sent = [bytes(r.value).decode() for r in seen["rows"] if r.partition == partition]
        assert sent == [f"{partition}:{o}" for o in (0, 3, 5, 9, 400_000)]
    assert {h.key for r in seen["rows"] for h in r.headers} == {"archived_timestamp"}


def test_archived_records_of_two_writes_are_all_read_back(spark, tmp_path):
    from tidemark.operators.topics import batch_read
    from tidemark.sinks.topics import read_archive, write_topic

    archive = str(tmp_path / "archive")
    for values in (["a", "b", "c"], ["d", "e"]):
        write_topic(spark.createDataFrame([("k", v) for v in values], "key string, value string"), "t", archive=archive)
    records = read_archive(spark, archive)
    assert records.select("offset").distinct().count() == 5
    assert sorted(r.value for r in batch_read(records, "t").collect()) == ["a", "b", "c", "d", "e"]
