import datetime as dt
import itertools
import os

import pytest

from tidemark.sources.topics import RECORD_SCHEMA, stream_archive
from tidemark.streaming import rates as R
from tidemark.streaming import topics as ST
from tidemark.streaming import updates as U
from tidemark.streaming.runner import UNTIL_DONE, latest_per_key, run_until_done, start_batch_log, start_foreach_batch

UTC = dt.timezone.utc
_ARRIVAL = itertools.count(1_700_000_000, 10)


def arrive(folder):
    """Give a freshly written batch folder the next modification time, so a file stream picks it up in order."""
    t = next(_ARRIVAL)
    for root, _, files in os.walk(folder):
        for f in files:
            os.utime(os.path.join(root, f), (t, t))


def write_batch(spark, folder, name, n, start=0, topic="stream1", t0="2025-01-01 00:00:00"):
    base = dt.datetime.fromisoformat(t0).replace(tzinfo=UTC)
    data = [(None, bytearray(b"x"), topic, 0, start + i, base + dt.timedelta(seconds=i), 0) for i in range(n)]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    arrive(f"{folder}/{name}")


def test_cumulative_and_batch_rates_over_five_batches_with_restart(spark, tmp_dir):
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    os.makedirs(src)
    counts = [25, 7, 0, 10]
    offset = 0
    for i, n in enumerate(counts):
        write_batch(spark, src, f"b{i}", n, offset)
        offset += n
    stream = stream_archive(spark, src, files_per_trigger=1, recursive=True)
    rps_seen = []

    def keep(batch, batch_id):
        rps_seen.extend(r.rps for r in batch.collect())

    run_until_done(start_foreach_batch(R.cumulative_rate(stream), keep, f"{out}/cp1", "complete", UNTIL_DONE))
    assert rps_seen == [2.5, 3.2, 4.2] or rps_seen == [2.5, 3.2, 3.2, 4.2]
    run_until_done(start_foreach_batch(stream, R.publish_batch_rate(archive=f"{out}/metrics"), f"{out}/cp2", "append", UNTIL_DONE))
    write_batch(spark, src, "b4", 8, offset)
    run_until_done(start_foreach_batch(R.cumulative_rate(stream), keep, f"{out}/cp1", "complete", UNTIL_DONE))
    assert rps_seen[-1] == 5.0
    run_until_done(start_foreach_batch(stream, R.publish_batch_rate(archive=f"{out}/metrics"), f"{out}/cp2", "append", UNTIL_DONE))
    vals = sorted(r.value for r in spark.read.parquet(f"{out}/metrics").collect())
    assert vals == sorted(["2", "0", "1", "0"])


def test_window_rates_and_key_state(spark, tmp_dir):
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    os.makedirs(src)
    write_batch(spark, src, "b0", 25, 0)
    write_batch(spark, src, "b1", 3, 25, t0="2024-12-31 23:59:58")
    stream = stream_archive(spark, src, recursive=True)
    run_until_done(start_batch_log(R.window_rate(stream), f"{out}/w", f"{out}/cpw", "update", UNTIL_DONE))
    got = {r.window_start.strftime("%H:%M:%S"): (r.records, r.rate) for r in latest_per_key(spark, f"{out}/w", ["window_start"], "window_start timestamp, records long, rate long").collect()}
    assert got == {"23:59:50": (2, 0), "00:00:00": (11, 1), "00:00:10": (10, 1), "00:00:20": (5, 0)}


def test_key_state_counts_each_record_once(spark, tmp_dir):
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data = [(bytearray(k), None, "weblogs", 0, o, base + dt.timedelta(minutes=o), 0) for k, o in [(b"h", 0), (b"h", 1), (b"g", 2), (b"h", 1)]]
    data.append((None, None, "weblogs", 0, 9, base, 0))
    spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(f"{src}/b0")
    run_until_done(start_batch_log(ST.key_state(stream_archive(spark, src, recursive=True)), f"{out}/s", f"{out}/cp", "update", UNTIL_DONE))
    got = {r.key: r.records for r in latest_per_key(spark, f"{out}/s", ["key"], "key string, records long, first_seen timestamp, last_seen timestamp").collect()}
    assert got == {"h": 2, "g": 1}


def test_rows_dropped_by_a_watermark_raise(spark, tmp_dir):
    # Spark filters late rows by the watermark of the batch before the last, so the old rows come third.
    for i, day in enumerate(("2025-01-03", "2025-01-03", "2025-01-01")):
        write_batch(spark, f"{tmp_dir}/in", f"batch-{i}", 5, start=5 * i, t0=f"{day} 00:00:00")
    stream = stream_archive(spark, f"{tmp_dir}/in", recursive=True, files_per_trigger=1)
    for delay in ("1 hour", "3 days"):
        counts = R.window_rate(stream, watermark=delay)
        query = start_batch_log(counts, f"{tmp_dir}/{delay[0]}", f"{tmp_dir}/cp{delay[0]}", "update", UNTIL_DONE)
        if delay == "1 hour":
            with pytest.raises(RuntimeError, match="late rows"):
                run_until_done(query)
        else:
            run_until_done(query)


def test_price_updates_merge_and_tombstones(spark, tmp_dir):
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)

    def upd(k, off, price, part=0):
        v = None if price is None else bytearray(f'"{{{k}}}",{price},"2023-03-31 00:00","CM2 0AA","D","N","F"'.encode())
        return (bytearray(k.encode()), v, "price-updates", part, off, base, 0)

    spark.createDataFrame([upd("a", 0, 100), upd("b", 1, 200), upd("a", 2, 150)], RECORD_SCHEMA).write.parquet(f"{src}/b0")
    arrive(f"{src}/b0")
    spark.createDataFrame([upd("b", 3, None), upd("a", 2, 150), upd("c", 4, 5)], RECORD_SCHEMA).write.parquet(f"{src}/b1")
    arrive(f"{src}/b1")
    spark.createDataFrame([upd("b", 1, 200), upd("d", 5, 9)], RECORD_SCHEMA).write.parquet(f"{src}/b2")
    arrive(f"{src}/b2")
    stream = stream_archive(spark, src, files_per_trigger=1, recursive=True)
    run_until_done(start_foreach_batch(stream, U.merge_batches(f"{out}/t", fold_every=2), f"{out}/cp", "append", UNTIL_DONE))
    assert os.path.isdir(f"{out}/t/base/upto=1")
    got = sorted((r.transaction_id, r.price, str(r.transfer_date)) for r in U.current(spark, f"{out}/t").collect())
    assert got == [("a", 150, "2023-03-31"), ("c", 5, "2023-03-31"), ("d", 9, "2023-03-31")]


def test_key_state_restart_continues_from_checkpoint(spark, tmp_dir):
    src, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)

    def batch(name, rows):
        data = [(bytearray(k), None, "weblogs", 0, o, base + dt.timedelta(minutes=o), 0) for k, o in rows]
        spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(f"{src}/{name}")
        arrive(f"{src}/{name}")

    def run():
        q = start_batch_log(ST.key_state(stream_archive(spark, src, recursive=True)), f"{out}/s", f"{out}/cp", "update", UNTIL_DONE)
        run_until_done(q)
        schema = "key string, records long, first_seen timestamp, last_seen timestamp"
        return {r.key: (r.records, r.last_seen.minute) for r in latest_per_key(spark, f"{out}/s", ["key"], schema).collect()}

    batch("b0", [(b"h", 0), (b"h", 1)])
    assert run() == {"h": (2, 1)}
    batch("b1", [(b"h", 1), (b"h", 5), (b"g", 6)])
    assert run() == {"h": (3, 5), "g": (1, 6)}


def test_streams_read_a_table_stored_as_part_files(spark, tmp_path):
    import os

    from tidemark.plans import streams

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{source}/topic_records.parquet").repartition(3).write.parquet(str(tmp_path / "topic_records.parquet"))
    for query in (streams.stream_cumulative_rate, streams.stream_rate_per_topic, streams.stream_key_state, streams.topic_stream_decode):
        expected = sorted(map(str, query(spark, source).collect()))
        assert expected and sorted(map(str, query(spark, str(tmp_path)).collect())) == expected


def test_district_counts_follow_moves_deletes_and_replayed_batches(spark, tmp_dir):
    table, now = f"{tmp_dir}/sales", dt.datetime(2025, 1, 1, tzinfo=UTC)

    def batch(*updates):
        data = []
        for key, offset, price, postcode in updates:
            # Made-up sales in the form of the price updates.
            value = None if price is None else bytearray(f'"{key}",{price},"2023-03-31 00:00","{postcode}","D","N","F"'.encode())
            data.append((bytearray(key.encode()), value, "price-updates", 0, offset, now, 0))
        return spark.createDataFrame(data, RECORD_SCHEMA)

    postcodes = spark.createDataFrame([("1", "P1", "north"), ("2", "P1", "wrong"), ("3", "P2", "south")], "pk string, postcode string, district string")

    def report():
        return {r.district: (r.sales, r.avg_price) for r in U.sales_by_district(spark, table, postcodes).collect()}

    merge = U.merge_and_count(table, fold_every=2)
    merge(batch(("a", 0, 100, "P1"), ("b", 1, 300, "P1"), ("c", 2, 50, "P9")), 0)
    assert report() == {"north": (2, 200.0), None: (1, 50.0)}
    second = batch(("a", 3, 120, "P2"), ("c", 4, None, None), ("b", 1, 300, "P1"))
    for _ in range(2):  # a batch that failed late runs again
        merge(second, 1)
        assert report() == {"north": (1, 300.0), "south": (1, 120.0)}
    merge(batch(("b", 5, None, None), ("a", 0, 100, "P1")), 2)
    assert report() == {"south": (1, 120.0)}
