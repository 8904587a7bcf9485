import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.sinks import files
from tidemark.sinks.files import read_csv, write_csv, write_schema_file, write_schema_tree
from tidemark.sinks.search import write_bulk_file


def test_single_file_csv_sorted_without_header(spark, tmp_dir):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), (" d ", 1)], "word string, count long").repartition(4)
    write_csv(df, f"{tmp_dir}/df", order_by=[F.desc("count"), F.asc("word")])
    parts = glob.glob(f"{tmp_dir}/df/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["c,5", "a,2", "b,2", "d,1"]
    write_csv(df.limit(1), f"{tmp_dir}/df")
    assert len(glob.glob(f"{tmp_dir}/df/part-*")) == 1


def test_one_file_is_formatted_by_many_tasks(spark, tmp_dir, monkeypatch):
    joined = []
    join = files._join_files
    monkeypatch.setattr(files, "_join_files", lambda spark, fs, parts, target: (joined.append(len(parts)), join(spark, fs, parts, target)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.range(0, 20_000, 1, 6).select("id", F.concat(F.lit('a "quoted",\nname '), "id").alias("name"))
        write_csv(table, f"{tmp_dir}/one", header=True, order_by=[F.desc("id")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined[0] > 6 and len(glob.glob(f"{tmp_dir}/one/part-*")) == 1 and os.path.exists(f"{tmp_dir}/one/_SUCCESS")
    assert not glob.glob(f"{tmp_dir}/one/_shares-*")
    with open(glob.glob(f"{tmp_dir}/one/part-*")[0], newline="") as f:
        assert f.readline() == "id,name\n" and f.readline().startswith("19999,")
    read = read_csv(spark, f"{tmp_dir}/one", table.schema, header=True)
    assert read.exceptAll(table).count() == 0 and read.count() == 20_000


def test_one_file_in_every_save_mode(spark, tmp_dir):
    one, none = spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([], "id long")
    for mode, n_files, content in (("append", 1, ["id", "1"]), ("append", 2, ["id", "1"]), ("ignore", 2, ["id", "1"]), ("overwrite", 1, ["id"])):
        write_csv(none if mode == "overwrite" else one, f"{tmp_dir}/t", header=True, mode=mode)
        parts = glob.glob(f"{tmp_dir}/t/part-*")
        assert len(parts) == n_files and all(open(p).read().split() == content for p in parts)
    write_csv(none, f"{tmp_dir}/t")
    assert [os.path.getsize(p) for p in glob.glob(f"{tmp_dir}/t/part-*")] == [0]


class ConcatenatingFiles:
    """Stands in for a file system that joins files itself."""

    def __init__(self, sizes):
        self.sizes, self.calls = sizes, []

    def getFileStatus(self, path):
        size = self.sizes[path.getName()]
        return type("Status", (), {"getLen": lambda _: size})()

    def hasPathCapability(self, path, name):
        return name == "fs.capability.paths.concat"

    def concat(self, first, others):
        self.calls.append(("concat", first.getName(), [p.getName() for p in others]))

    def rename(self, source, target):
        self.calls.append(("rename", source.getName(), target.getName()))

    def exists(self, path):
        return not self.sizes[path.getName()]

    def delete(self, path, recursive):
        self.calls.append(("delete", path.getName()))


def test_file_system_joins_the_shares_where_it_can(spark):
    fs = ConcatenatingFiles({"h": 3, "a": 9, "b": 0, "c": 5})
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(n) for n in ("h", "a", "b", "c", "one")]
    files._join_files(spark, fs, paths[:4], paths[4])
    assert fs.calls == [("concat", "h", ["a", "c"]), ("rename", "h", "one"), ("delete", "b")]


def test_header_and_refusal(spark, tmp_dir):
    df = spark.createDataFrame([(1, None)], "id long, street string")
    write_csv(df, f"{tmp_dir}/h", header=True, mode="errorifexists")
    with pytest.raises(Exception):
        write_csv(df, f"{tmp_dir}/h", header=True, mode="errorifexists")
    assert open(glob.glob(f"{tmp_dir}/h/part-*")[0]).read().splitlines() == ["id,street", "1,"]


def test_nested_columns_become_json_and_schema_tree(spark, tmp_dir):
    df = spark.createDataFrame([(1, {"a": "x"}, [1, 2])], "id long, m map<string,string>, l array<int>")
    write_csv(df, f"{tmp_dir}/n")
    assert open(glob.glob(f"{tmp_dir}/n/part-*")[0]).read().strip() == '1,"{\\"a\\":\\"x\\"}","[1,2]"'
    write_schema_tree(df, f"{tmp_dir}/schema")
    assert "|-- m: map" in open(glob.glob(f"{tmp_dir}/schema/part-*")[0]).read()
    write_schema_file(df, f"{tmp_dir}/schema.txt")
    assert open(f"{tmp_dir}/schema.txt").read() == df.schema.treeString()


def test_bulk_file_pairs_action_and_document(spark, tmp_dir):
    df = spark.createDataFrame([('{"index":{"_index":"metrics"}}', '{"a":"1"}')], "action string, doc string")
    write_bulk_file(df, f"{tmp_dir}/bulk")
    text = "".join(open(p).read() for p in glob.glob(f"{tmp_dir}/bulk/part-*"))
    assert text == '{"index":{"_index":"metrics"}}\n{"a":"1"}\n'


def test_bulk_sender_chunks_and_raises_on_failed_items():
    from tidemark.sinks.search import send_chunks

    bodies = []

    def ok(body):
        bodies.append(body.decode())
        return {"errors": False, "items": []}

    lines = [f'{{"index":{{"_index":"metrics"}}}}\n{{"k":"{i}"}}' for i in range(5)]
    assert send_chunks(lines, ok, chunk_docs=2) == 5
    assert [b.count('"_index"') for b in bodies] == [2, 2, 1]
    assert all(b.endswith("\n") for b in bodies)

    def failing(body):
        return {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}]}

    with pytest.raises(RuntimeError):
        send_chunks(lines, failing, chunk_docs=10)


def test_csv_keeps_line_breaks_empty_strings_and_nulls(spark, tmp_path):
    from tidemark.sinks.files import read_csv, write_csv

    rows = [(1, "a\nb"), (2, ""), (3, None), (4, 'say "x", y')]
    write_csv(spark.createDataFrame(rows, "i int, s string"), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), "i int, s string").collect())) == rows
