"""Access-log records: parsing, quarantine, typed ingest and reports.

Input is a DataFrame of shipped log lines with ``log_id, source, line_no,
line``.  A *record* is a line that is not blank.  A record that is one JSON
object has fields; any other record has every field null.  Times follow the
strict rule of :mod:`tidemark.functions.logtime`.

Per-host analyses (sessions, page transitions) never gather one host into one
task: they work on (host, five-minute) chunks and stitch chunk boundaries from
small per-chunk summaries, because one crawler host can make a large share of
all requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import jsonfields as J
from tidemark.functions.logtime import parse_access_time, utc_date, utc_hour
from tidemark.operators.fence import computed_once
from tidemark.operators.ranking import top_k_per_group
from tidemark.session import materialize

SESSION_GAP_SECONDS = 30 * 60
# Time chunk of one host scanned by one task in sessions and transitions.
_CHUNK_SECONDS = 300


SCANNED_FIELDS = ("time", "host", "method", "path", "status", "bytes")


def records(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Non-blank lines with ``_v``, the given (or all) fields of their JSON object, null when not one."""
    return lines.where(~J.is_blank("line")).withColumn("_v", J.parse_object("line", fields))


def json_log_scan(lines: DataFrame) -> DataFrame:
    """Fields of every record as text; ``corrupt`` holds lines that are not one JSON object."""
    v = F.col("_v")
    return computed_once(records(lines, SCANNED_FIELDS)).select(
        "log_id",
        *[J.field_text(v, f).alias(f) for f in SCANNED_FIELDS],
        F.when(v.isNull(), F.col("line")).alias("corrupt"),
    )


def with_timestamp(lines: DataFrame, fields: Sequence[str] | None = ("time",)) -> DataFrame:
    """Records with ``time`` (the JSON field, null for corrupt lines) and parsed ``timestamp``.

    ``_v`` has ``fields``, or all with None.
    """
    t = J.field_text(F.col("_v"), "time")
    return records(lines, fields).withColumn("time", t).withColumn("timestamp", parse_access_time(t))


def infer_fields(parsed: DataFrame) -> dict[str, str]:
    """Name and type of every field that the records' JSON objects have, by name.

    Fields with values of several types are text; ``json`` stands for nested ones.  Only one row
    per distinct field name reaches the driver.
    """
    entries = parsed.select(F.explode("_v").alias("name", "value"))
    kinds = entries.groupBy("name").agg(F.schema_of_variant_agg("value").alias("kind")).orderBy("name")
    named = {"VARIANT": "string", "VOID": "string", "OBJECT": "json", "ARRAY": "json"}
    return {r.name: named.get(r.kind.split("<")[0], r.kind.lower()) for r in kinds.collect()}


def _plain_type(kind: Column) -> Column:
    """A type as ``schema_of_variant_agg`` prints it, in the names of :func:`field_types`.

    Field names with special characters stand between backticks; an even number of backticks
    follows everything outside of them.
    """
    outside = r"(?=(?:[^`]*`[^`]*`)*[^`]*\z)"
    for found, plain in (
        (r"(?<![^<, ])DECIMAL\([0-9]+,\s*[0-9]+\)", "double"), (r"(?<![^<, ])(DOUBLE|FLOAT)(?!:)", "double"),
        (r"(?<![^<, ])(BIGINT|INT|SMALLINT|TINYINT)(?!:)", "bigint"), (r"(?<![^<, ])BOOLEAN(?!:)", "boolean"),
        (r"(?<![^<, ])(STRING|VARIANT|VOID)(?!:)", "string"), ("OBJECT<", "struct<"), ("ARRAY<", "array<"),
        (r"(?<=[:,])\s+", ""),
    ):
        kind = F.regexp_replace(kind, found + outside, plain)
    return F.replace(F.regexp_replace(kind, "(?<!`)`(?!`)", ""), F.lit("``"), F.lit("`"))


def field_types(lines: DataFrame) -> DataFrame:
    """``field, type, filled`` for every top-level field of the records' JSON objects.

    ``type`` is the narrowest that holds all values: bigint, double, boolean, string, array or struct.
    Values of different kinds, and nulls alone, are string.  ``filled`` counts the values that are
    not null.  Lines that are not one JSON object count as values of ``_corrupt_record``.
    """
    corrupt = F.create_map(F.lit("_corrupt_record"), F.parse_json(F.lit('""')))
    fields = records(lines).select(F.explode(F.coalesce("_v", corrupt)).alias("field", "value"))
    filled = F.col("value").isNotNull() & ~F.is_variant_null("value")
    return fields.groupBy("field").agg(F.schema_of_variant_agg("value").alias("type"), F.count_if(filled).alias("filled")).select(
        "field", _plain_type(F.col("type")).alias("type"), "filled"
    )


def log_timestamps(lines: DataFrame) -> DataFrame:
    return with_timestamp(lines).select("log_id", "time", "timestamp")


def daily_counts(stamped: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """``year, month, day, log_count`` per UTC day; null times form one all-null row."""
    d = utc_date(F.col(ts_col))
    return (
        stamped.select(
            F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
        )
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )


def classify(lines: DataFrame) -> DataFrame:
    """Records with ``reason`` (``not_json``, ``bad_time`` or null) and parsed ``ts``.

    Each line is parsed once: filters on ``reason`` stay above the parse.
    """
    ts = parse_access_time(J.field_text(F.col("_v"), "time"))
    return computed_once(
        records(lines, ("time", *ACCESS_LOG_SCHEMA.fieldNames()))
        .withColumn("ts", ts)
        .withColumn(
            "reason",
            F.when(F.col("_v").isNull(), F.lit("not_json")).when(F.col("ts").isNull(), F.lit("bad_time")),
        )
    )


def arrival_lag(classified: DataFrame) -> DataFrame:
    """``server, arrival_day, lag_days, records``: how far event days trail arrival days.

    The arrival day and server come from the shipped file name
    ``web-NNN/access-YYYY-MM-DD.json``; ``lag_days`` is the arrival day minus the
    record's UTC day (negative when a record is dated after its arrival).
    Lines of files not named that way are left out.
    """
    server = F.regexp_extract("source", r"(web-[0-9]+)/access-[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$", 1)
    arrival = F.try_to_date(F.regexp_extract("source", r"access-([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", 1), "yyyy-MM-dd")
    valid = classified.where(F.col("reason").isNull()).select(
        server.alias("server"), arrival.alias("arrival_day"), utc_date("ts").alias("_day")
    )
    return (
        valid.where((F.col("server") != "") & F.col("arrival_day").isNotNull())
        .groupBy("server", "arrival_day", F.datediff("arrival_day", "_day").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("log_id", "source", "line_no", "reason", "line")


# Declared schema of the access-log fields kept by ingest.  ``status`` is read
# from a number or a digit string; ``bytes`` only from an integer number (so
# "-" gives null); text fields as written.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)
INGEST_COLUMNS = ("log_id", "ts", "day", *ACCESS_LOG_SCHEMA.fieldNames())


def declared_field(v: Column, field: T.StructField) -> Column:
    """One field of the parsed record in its declared type."""
    if isinstance(field.dataType, T.StringType):
        return J.field_text(v, field.name)
    if isinstance(field.dataType, T.LongType):
        return J.field_integer_number(v, field.name)
    if isinstance(field.dataType, T.IntegerType):
        return J.field_int(v, field.name)
    return F.try_variant_get(v[field.name], "$", field.dataType.simpleString())


def typed(classified: DataFrame, schema: T.StructType = ACCESS_LOG_SCHEMA) -> DataFrame:
    """Valid records as a typed table: ``log_id, ts, day`` and the fields of ``schema``."""
    v = F.col("_v")
    return classified.where(F.col("reason").isNull()).select(
        "log_id",
        "ts",
        utc_date("ts").alias("day"),
        *[declared_field(v, f).alias(f.name) for f in schema.fields],
    )


def log_ingest(lines: DataFrame) -> DataFrame:
    return typed(classify(lines))


def log_quarantine(lines: DataFrame) -> DataFrame:
    return quarantined(classify(lines))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """``log_id, line, copies``: one row per distinct non-blank line text, smallest id kept."""
    return (
        lines.where(~J.is_blank("line"))
        .groupBy("line")
        .agg(F.min("log_id").alias("log_id"), F.count(F.lit(1)).alias("copies"))
        .select("log_id", "line", "copies")
    )


def status_hourly(ingested: DataFrame) -> DataFrame:
    return (
        ingested.groupBy(utc_hour("ts").alias("hour"), "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def error_rate_daily(ingested: DataFrame) -> DataFrame:
    errors = F.sum(F.when(F.col("status").between(500, 599), 1).otherwise(0))
    return (
        ingested.groupBy("day")
        .agg(F.count(F.lit(1)).alias("requests"), errors.cast("bigint").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def top_paths_daily(ingested: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        ingested.where(F.col("path").isNotNull())
        .groupBy("day", "path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("path")], k).select(
        "day", "rank", "path", "requests"
    )


def bytes_per_host(ingested: DataFrame) -> DataFrame:
    return ingested.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def distinct_hosts_daily(ingested: DataFrame) -> DataFrame:
    return ingested.groupBy("day").agg(F.count_distinct("host").alias("hosts"))


def approx_distinct_hosts_daily(ingested: DataFrame, rsd: float = 0.01) -> DataFrame:
    return ingested.groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def approx_bytes_quantiles(ingested: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-day p50 and p95 of bytes with rank error at most 1/accuracy of the day's count."""
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (
        ingested.where(F.col("bytes").isNotNull())
        .groupBy("day")
        .agg(q.alias("q"))
        .select("day", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p95"))
    )


def sliding_host_hits(ingested: DataFrame, threshold: int = 50, minutes: int = 5) -> DataFrame:
    """``host, window_start, requests`` for windows of ``minutes``, one starting each minute, with ``threshold`` requests or more.

    Requests are counted per minute first; the counts, not the records, are spread over their windows.
    """
    per_minute = (
        ingested.where(F.col("host").isNotNull())
        .groupBy("host", F.window("ts", "1 minute").start.alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_minute.groupBy("host", F.window("_minute", f"{minutes} minutes", "1 minute").start.alias("window_start"))
        .agg(F.sum("_n").alias("requests"))
        .where(F.col("requests") >= threshold)
    )


# ---------------------------------------------------------------------------
# Sessions: a host's records split where the gap to the previous record is
# larger than 30 minutes.  A five-minute chunk cannot hold such a gap, so its
# records lie in one session and only its first and last times matter.


def chunk_of(ts: Column, seconds: int = _CHUNK_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds))


def by_chunk(ingested: DataFrame, seconds: int = _CHUNK_SECONDS) -> DataFrame:
    """Records that have a host, with their ``_chunk`` of time."""
    return ingested.where(F.col("host").isNotNull()).withColumn("_chunk", chunk_of(F.col("ts"), seconds))


def session_chunks(chunked: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per host and chunk with its first and last time, its records and the session ``_sid`` that it lies in."""
    pieces = chunked.groupBy("host", "_chunk").agg(
        F.min(F.unix_micros("ts")).alias("_s"), F.max(F.unix_micros("ts")).alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    pw = Window.partitionBy("host").orderBy("_s")
    gap = F.lit(gap_seconds * 1_000_000)
    return pieces.withColumn(
        "_new", F.coalesce((F.col("_s") - F.lag("_e").over(pw) > gap).cast("int"), F.lit(1))
    ).withColumn("_sid", F.sum("_new").over(pw.rowsBetween(Window.unboundedPreceding, 0)))


def sessions(ingested: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``host, session_start, session_end, requests``; ``gap_seconds`` is at least 1."""
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    linked = session_chunks(by_chunk(ingested, min(_CHUNK_SECONDS, gap_seconds)), gap_seconds)
    return linked.groupBy("host", "_sid").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("_n").cast("bigint").alias("requests"),
    ).drop("_sid")


def concurrent_sessions(found: DataFrame) -> DataFrame:
    """``hour, peak, peak_at``: the most sessions open at one instant of each UTC hour, and the first such instant.

    ``found`` are :func:`sessions`, open from their first to their last request, both included.  Openings and
    closings are summed per instant, then added up in order: within each hour, and over the
    hours' totals, of which there is one row per hour.
    """
    def change(at: Column, by: int, marks: bool = False) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(marks).alias("open"))

    hours = F.sequence(utc_hour("session_start"), utc_hour("session_end"), F.expr("interval 1 hour"))
    changes = F.concat(
        F.array(change(F.col("session_start"), 1), change(F.timestamp_micros(F.unix_micros("session_end") + 1), -1)),
        F.transform(hours, lambda hour: change(hour, 0, marks=True)),
    )
    instants = materialize(
        found.select(F.inline(changes)).groupBy(utc_hour("at").alias("hour"), "at").agg(F.sum("by").alias("by"), F.max("open").alias("open"))
    )
    totals = instants.groupBy("hour").agg(F.sum("by").alias("total"), F.max("open").alias("any_open"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("hour", "any_open", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    running = F.sum("by").over(Window.partitionBy("hour").orderBy("at")) + F.col("carried")
    counted = instants.join(carried.where("any_open").drop("any_open"), "hour").select("hour", "at", running.alias("sessions"))
    best = F.max(F.struct("sessions", (-F.unix_micros("at")).alias("first"))).alias("best")
    return counted.groupBy("hour").agg(best).select("hour", F.col("best.sessions").alias("peak"), F.timestamp_micros(-F.col("best.first")).alias("peak_at"))


FUNNEL = ("/product", "/cart", "/checkout")


def funnel_step(path: Column, steps: tuple[str, str, str] = FUNNEL) -> Column:
    """The step, from 1, that a path belongs to: it is the step's own or lies below it."""
    page = page_of(path)
    return F.coalesce(*[F.when((page == p) | page.startswith(p + "/"), i + 1) for i, p in enumerate(steps)])


def purchase_funnel(ingested: DataFrame, steps: tuple[str, str, str] = FUNNEL) -> DataFrame:
    """``day, step, sessions``: sessions that start on a UTC day and reach each of three steps in order.

    A record is of a step when its path is the step's or lies below it.  Each chunk of a host's
    records is reduced to the step that a session has reached after it, for each step it may have reached before.
    Sessions then combine their chunks in order: one task gets a few numbers per five minutes of a session, never its records.
    """
    rows = materialize(by_chunk(ingested).select("host", "_chunk", "ts", funnel_step(F.col("path"), steps).alias("_step"), F.struct("ts", "log_id").alias("_at")))

    chunk = Window.partitionBy("host", "_chunk")
    placed = rows.where("_step is not null").withColumns({
        "_first": F.min(F.when(F.col("_step") == 1, F.col("_at"))).over(chunk),
        "_last": F.max(F.when(F.col("_step") == 3, F.col("_at"))).over(chunk),
    })
    second = F.when(F.col("_step") == 2, F.when(F.col("_at") < F.col("_last"), 3).otherwise(2))
    reached = placed.groupBy("host", "_chunk").agg(F.array(
        F.greatest(F.max(F.when(F.col("_at") > F.col("_first"), second)), F.max(F.when(F.col("_step") == 1, 1)), F.lit(0)),
        F.greatest(F.max(second), F.lit(1)),
        F.greatest(F.max(F.when(F.col("_step") == 3, 3)), F.lit(2)),
        F.lit(3),
    ).alias("_after"))

    chunks = session_chunks(rows, SESSION_GAP_SECONDS).join(reached, ["host", "_chunk"], "left")
    in_order = F.sort_array(F.collect_list(F.when(F.col("_after").isNotNull(), F.struct("_chunk", "_after"))))
    furthest = F.aggregate(in_order, F.lit(0), lambda at, c: F.element_at(c["_after"], at + 1))
    visits = chunks.groupBy("host", "_sid").agg(F.timestamp_micros(F.min("_s")).alias("_start"), furthest.alias("_furthest"))
    by_day = visits.groupBy(utc_date("_start").alias("day")).agg(
        *[F.count_if(F.col("_furthest") >= i).alias(f"_{i}") for i in (1, 2, 3)]
    )
    return by_day.select("day", F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"_{i}").alias("sessions")) for i in (1, 2, 3)])))


def page_transitions(ingested: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``from_path, to_path, moves``: each record and its successor within a session.

    Successors inside a chunk come from ``lead``; across chunks the last record
    of a chunk pairs with the first record of the host's next non-empty chunk,
    found over per-chunk summaries.  The few columns both branches read are
    materialized once, so the log lines are parsed once.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    order = [F.col("ts"), F.col("log_id")]
    w = Window.partitionBy("host", "_chunk").orderBy(*order)
    rows = materialize(
        by_chunk(ingested).select("host", "_chunk", "ts", "log_id", "path", F.unix_micros("ts").alias("_us"))
    )
    inner = (
        rows.withColumn("_nus", F.lead("_us").over(w))
        .withColumn("_npath", F.lead("path").over(w))
        .where(F.col("_nus").isNotNull() & (F.col("_nus") - F.col("_us") <= gap))
        .select(F.col("path").alias("from_path"), F.col("_npath").alias("to_path"))
    )
    first_last = rows.groupBy("host", "_chunk").agg(
        F.min_by(F.struct("_us", "path"), F.struct("_us", "log_id")).alias("_first"),
        F.max_by(F.struct("_us", "path"), F.struct("_us", "log_id")).alias("_last"),
    )
    cw = Window.partitionBy("host").orderBy("_chunk")
    across = (
        first_last.withColumn("_next", F.lead("_first").over(cw))
        .where(F.col("_next").isNotNull() & (F.col("_next._us") - F.col("_last._us") <= gap))
        .select(F.col("_last.path").alias("from_path"), F.col("_next.path").alias("to_path"))
    )
    return (
        inner.unionByName(across)
        .groupBy("from_path", "to_path")
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def hourly_host_traffic(ingested: DataFrame) -> DataFrame:
    return (
        ingested.where(F.col("host").isNotNull())
        .groupBy("host", utc_hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _hourly_baseline(hours: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and deviation of hourly counts, from their number, sum and sum of squares.

    Counts of independent requests vary by the root of their mean at least, so the deviation is
    never taken smaller.  That keeps single requests of quiet hosts from standing out.
    """
    mean = total / hours
    variance = (squares - hours * mean * mean) / F.greatest(hours - 1, F.lit(1))
    return mean, F.sqrt(F.greatest(variance, mean, F.lit(1.0)))


def traffic_anomalies(ingested: DataFrame, z_threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Hours and silent stretches that depart from a host's normal hourly traffic.

    A host's baseline covers every hour from its first to its last active hour, silent hours
    counting as zero.  A host seen over less than ``min_hours`` has no normal traffic of its own
    yet; its hours are held against those of all hosts.  A silent stretch, between two active
    hours or from the last one to the end of the data, is judged as a whole and only for hosts
    with a baseline of their own.

    Output: ``host, hour, hours, requests, mean_requests, std_requests, z_score``, where ``hour``
    is the first of ``hours`` hours that together hold ``requests``.
    """
    hourly = materialize(hourly_host_traffic(ingested))
    hour_number = F.floor(F.unix_seconds("hour") / F.lit(3600))
    per_host = hourly.groupBy("host").agg(
        (F.max(hour_number) - F.min(hour_number) + 1).alias("_n"),
        F.sum("requests").cast("double").alias("_s"),
        F.sum(F.col("requests").cast("double") * F.col("requests")).alias("_ss"),
    )
    all_mean, all_std = _hourly_baseline(F.sum("_n"), F.sum("_s"), F.sum("_ss"))
    own = F.col("_n") >= min_hours
    mean, std = _hourly_baseline(F.col("_n"), F.col("_s"), F.col("_ss"))
    baselines = per_host.select(
        "host",
        own.alias("_own"),
        F.when(own, mean).otherwise(per_host.agg(all_mean).scalar()).alias("mean_requests"),
        F.when(own, std).otherwise(per_host.agg(all_std).scalar()).alias("std_requests"),
    )
    next_active = F.coalesce(
        F.lead(hour_number).over(Window.partitionBy("host").orderBy("hour")),
        hourly.agg(F.max(hour_number) + 1).scalar(),
    )
    active = F.struct("hour", F.lit(1).cast("bigint").alias("hours"), "requests")
    silent = F.struct(
        F.timestamp_seconds((F.col("_h") + 1) * 3600).alias("hour"), (F.col("_next") - F.col("_h") - 1).alias("hours"),
        F.lit(0).cast("bigint").alias("requests"),
    )
    stretches = hourly.withColumn("_h", hour_number).withColumn("_next", next_active).select("host", F.inline(F.array(active, silent)))
    z = (F.col("requests") - F.col("hours") * F.col("mean_requests")) / (F.sqrt("hours") * F.col("std_requests"))
    return (
        stretches.where("hours > 0")
        .join(baselines, "host")
        .where(F.col("_own") | (F.col("requests") > 0))
        .withColumn("z_score", z)
        .where(F.abs("z_score") > z_threshold)
        .select("host", "hour", "hours", "requests", "mean_requests", "std_requests", "z_score")
    )


def page_of(c: Column) -> Column:
    """A path with any query string (from the first '?') removed."""
    return F.substring_index(c, "?", 1)
