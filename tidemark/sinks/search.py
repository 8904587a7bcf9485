"""Bulk export of documents to a search index.

:func:`write_bulk_file` writes newline-delimited bulk-index lines (action line,
then document line) as text.  :func:`index_documents` sends the same lines to
a search server's ``_bulk`` endpoint from the executors, in bounded chunks per
partition, asks the index to wait for refresh, and raises when any item fails.
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(indexed: DataFrame) -> DataFrame:
    """One text row per document: its action line and document line, each ended by a line feed."""
    return indexed.select(F.concat(F.col("action"), F.lit("\n"), F.col("doc")).alias("value"))


def write_bulk_file(indexed: DataFrame, path: str) -> None:
    bulk_lines(indexed).write.mode("overwrite").option("lineSep", "\n").text(path)


def check_reply(reply: dict) -> None:
    """Raise when a bulk reply reports any failed item."""
    if reply.get("errors"):
        failed = [i for i in reply.get("items", []) if next(iter(i.values())).get("error")]
        raise RuntimeError(f"bulk indexing failed for {len(failed)} documents: {failed[:3]}")


def post_bulk(url: str, body: bytes, timeout: float) -> dict:
    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def send_chunks(lines, send, chunk_docs: int = 500) -> int:
    """Send bulk lines in bodies of at most ``chunk_docs`` documents; returns documents sent."""
    buf, sent = [], 0
    for line in lines:
        buf.append(line + "\n")
        if len(buf) >= chunk_docs:
            check_reply(send("".join(buf).encode("utf-8")))
            sent += len(buf)
            buf = []
    if buf:
        check_reply(send("".join(buf).encode("utf-8")))
        sent += len(buf)
    return sent


def index_documents(indexed: DataFrame, endpoint: str, chunk_docs: int = 500, timeout: float = 30.0) -> None:
    """Send documents to ``<endpoint>/_bulk?refresh=wait_for`` from each partition.

    Each task sends its own documents in bounded bodies; a failed item fails
    the task, and so the job.
    """
    url = endpoint.rstrip("/") + "/_bulk?refresh=wait_for"

    def send_partition(rows):
        send_chunks((r.value for r in rows), lambda body: post_bulk(url, body, timeout), chunk_docs)

    bulk_lines(indexed).foreachPartition(send_partition)
