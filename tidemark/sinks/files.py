"""File sinks: CSV export and a schema tree beside it."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Writer options that keep white space around values.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def flatten_nested(df: DataFrame) -> DataFrame:
    """Nested columns (struct, array, map, variant) as JSON text, since CSV holds only scalars."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = False,
    mode: str = "overwrite",
    num_files: int | None = 1,
    order_by: Sequence[Column | str] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as CSV under ``path``.

    ``num_files=1`` gives one part file (see :func:`write_one_csv`), any other number that many, and None
    as many as ``df`` has partitions.  With ``order_by``, rows are sorted over all files.
    White space around values is trimmed unless :data:`KEEP_SPACES` is among the options.
    """
    out = flatten_nested(df)
    options["header"] = str(header).lower()
    if num_files is not None and num_files != 1:
        out = out.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by) if order_by else out.repartition(num_files)
    elif order_by:
        out = out.orderBy(*order_by)
    if num_files == 1:
        write_one_csv(out, path, mode, options)
    else:
        out.write.mode(mode).options(**options).csv(path)


def write_one_csv(df: DataFrame, path: str, mode: str, options: dict[str, str]) -> None:
    """One CSV part file under ``path`` with the rows of ``df`` in their order, without sending them through one task.

    Tasks sort and format their shares in parallel into a hidden folder, and only finished bytes are joined:
    by the file system itself where it can concatenate files, else by copying them on the driver.
    ``_SUCCESS`` appears when the file is complete.
    """
    spark = df.sparkSession
    # A table without rows checks and prepares the target as ``mode`` asks, and brings the header, if there is one.
    start = df.limit(0).write.mode(mode).options(**options).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = set()
    if fs.exists(folder):
        if mode == "ignore":
            return
        if mode == "append":
            before = {str(p) for p in _part_files(fs, folder)}
    start.csv(path)
    run = uuid.uuid4().hex
    shares = jvm.org.apache.hadoop.fs.Path(folder, f"_shares-{run}")
    df.write.options(**{**options, "header": "false"}).csv(shares.toString())
    first = [p for p in _part_files(fs, folder) if str(p) not in before]  # at most a file with the header
    _join_files(spark, fs, [*first, *_part_files(fs, shares)], jvm.org.apache.hadoop.fs.Path(folder, f"part-00000-{run}.csv"))
    fs.delete(shares, True)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def _part_files(fs, folder) -> list:
    """Paths of the part files in ``folder``, in the order of their partitions."""
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-")]
    return sorted(found, key=lambda p: (int(re.match(r"part-(\d+)", p.getName())[1]), p.getName()))


def _join_files(spark, fs, parts: list, target) -> None:
    """Make ``target`` of the bytes of ``parts``, which go."""
    filled = [p for p in parts if fs.getFileStatus(p).getLen()]
    if len(filled) > 1 and fs.hasPathCapability(target, "fs.capability.paths.concat"):
        others = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(filled) - 1)
        for i, p in enumerate(filled[1:]):
            others[i] = p
        fs.concat(filled[0], others)
        filled = filled[:1]
    if len(filled) == 1:
        fs.rename(filled[0], target)
    else:
        out = fs.create(target, False)
        try:
            for p in filled:
                share = fs.open(p)
                try:
                    spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(share, out, 1 << 20, False)
                finally:
                    share.close()
        finally:
            out.close()
    for p in parts:
        if fs.exists(p):
            fs.delete(p, False)


def read_csv(spark, path: str, schema: str | T.StructType, header: bool = False) -> DataFrame:
    """Read what :func:`write_csv` wrote, with line breaks, empty strings and nulls as they were."""
    reader = spark.read.schema(schema).options(header=str(header).lower(), multiLine="true")
    # The writer leaves a null empty and quotes an empty string; a null marker that never occurs keeps them apart.
    return reader.option("nullValue", "\u0000").csv(path)


def write_text_file(spark, path: str, text: str) -> None:
    """Write one small text file through Hadoop's file system API (same file system as the data)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_schema_file(df: DataFrame, path: str) -> None:
    """Write ``df.schema.treeString()`` to the single file ``path``."""
    write_text_file(df.sparkSession, path, df.schema.treeString())


def write_schema_tree(df: DataFrame, path: str) -> None:
    """Write ``df.schema.treeString()`` as one text file in folder ``path``.

    The schema travels through Spark's own writer, so it lands on the same
    file system as the data (a local file on the driver would not).
    """
    spark = df.sparkSession
    tree = df.schema.treeString()
    spark.createDataFrame([(tree,)], "value string").coalesce(1).write.mode("overwrite").text(path)
