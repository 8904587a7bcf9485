"""What visitors do over time: coming back, buying after a referral, and running into a rate limit.

Input are typed log records (:func:`tidemark.operators.logs.log_ingest`); a visitor is a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_date
from tidemark.operators import logs as L
from tidemark.session import materialize

REFERRAL_DAYS = 30


def weekly_retention(ingested: DataFrame) -> DataFrame:
    """``first_week, weeks_later, visitors``: how many visitors first seen in a week come back in each later one.

    Weeks start on Monday, UTC, and go on to the newest week with any record of a host.
    """
    week = F.trunc(utc_date("ts"), "week")
    # A host has at most one entry per week, however many records.
    seen = ingested.where("host is not null").groupBy("host").agg(F.min(week).alias("first_week"), F.collect_set(week).alias("weeks"))
    counts = materialize(seen.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("n")))
    newest = counts.agg(F.max("week")).scalar()
    weeks = F.explode(F.sequence("first_week", newest, F.expr("interval 7 days")))
    every = counts.where("week = first_week").select("first_week", weeks.alias("week"))
    later = F.floor(F.datediff("week", "first_week") / 7).cast("int")
    return every.join(counts, ["first_week", "week"], "left").select("first_week", later.alias("weeks_later"), F.coalesce("n", F.lit(0)).alias("visitors"))


def referring_site(referer: Column, own_site: str) -> Column:
    """The host name in a referrer's URL, in lower case; null if it isn't an HTTP URL or is ``own_site``."""
    authority = F.regexp_extract(referer, r"^(?i:https?)://([^/?#]*)", 1)
    site = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*\z", ""))
    return F.when((site != "") & (site != own_site), site)


def purchases_by_site(ingested: DataFrame, own_site: str, days: int = REFERRAL_DAYS) -> DataFrame:
    """``day, site, purchases``: purchases credited to the outside site that last sent the visitor.

    A purchase is a session that gets from a product to the cart and on to checkout, made with the first record to
    do so.  Its site is that of the host's latest referral up to then, also from an earlier session, and null if
    there is none within ``days``.
    """
    at = F.struct("ts", "log_id")
    rows = L.by_chunk(ingested).select("host", "_chunk", "ts", at.alias("at"), L.funnel_step(F.col("path")).alias("step"), referring_site(F.col("referer"), own_site).alias("site"))
    rows = materialize(rows)
    chunks = materialize(L.session_chunks(rows).select("host", "_chunk", "_sid"))
    steps = rows.where("step is not null").join(chunks, ["host", "_chunk"]).select("host", "_sid", "step", "at")
    reached = steps.where("step = 1").groupBy("host", "_sid").agg(F.min("at").alias("since"))
    for step in (2, 3):
        later = steps.where(F.col("step") == step).join(reached, ["host", "_sid"]).where("at > since")
        reached = later.groupBy("host", "_sid").agg(F.min("at").alias("since"))
    bought = materialize(reached.select("host", L.chunk_of(F.col("since.ts")).alias("_chunk"), F.col("since").alias("bought")))

    # A chunk lies in one session, so it has one purchase at most.  Referrals before its chunk come from one row per chunk.
    referrals = rows.where("site is not null").select("host", "_chunk", F.struct("at", "site").alias("referral"))
    newest = chunks.select("host", "_chunk").join(referrals.groupBy("host", "_chunk").agg(F.max("referral").alias("newest")), ["host", "_chunk"], "left")
    before = Window.partitionBy("host").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = newest.select("host", "_chunk", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    same = referrals.join(bought, ["host", "_chunk"]).where("referral.at <= bought").groupBy("host", "_chunk").agg(F.max("referral").alias("same"))
    credited = bought.join(earlier, ["host", "_chunk"]).join(same, ["host", "_chunk"], "left").withColumn("last", F.coalesce("same", "earlier"))
    recent = F.unix_micros("bought.ts") - F.unix_micros("last.at.ts") <= days * 86_400_000_000
    return credited.groupBy(utc_date("bought.ts").alias("day"), F.when(recent, F.col("last.site")).alias("site")).agg(F.count(F.lit(1)).alias("purchases"))


def refused_requests(ingested: DataFrame, at_once: int = 20, seconds_each: int = 6) -> DataFrame:
    """``host, day, requests, refused``: what a rate limit would have refused.

    A host may send ``at_once`` requests at once and one per ``seconds_each`` seconds in the long run: its credit grows by one a
    second up to ``at_once * seconds_each``, and an accepted request takes ``seconds_each`` of it.

    Each request depends on all before it, but a host's log is still not read in one piece.  Requests are counted per second, and
    an hour of them becomes a table that gives, for every credit the host may come with, the credit left and the requests refused.
    Only these tables are gone through in order.  After a pause that fills the credit there is but one to look at.
    """
    full = at_once * seconds_each
    seconds = ingested.where("host is not null").groupBy("host", F.unix_seconds("ts").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    hours = seconds.groupBy("host", F.floor(F.col("second") / F.lit(3600)).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("second", "n"))).alias("seconds"), F.sum("n").alias("requests"))
    in_order = Window.partitionBy("host").orderBy("hour")
    first, last = F.col("seconds")[0]["second"], F.element_at("seconds", -1)["second"]
    hours = hours.withColumn("before", F.lag(last).over(in_order))
    hours = hours.withColumn("rested", F.coalesce(first - F.col("before") >= full, F.lit(True)))
    hours = hours.withColumn("run", F.sum(F.col("rested").cast("int")).over(in_order))

    def outcome(credit: Column, refused: Column) -> Column:
        return F.struct(credit.cast("long").alias("credit"), refused.cast("long").alias("refused"))

    def pass_second(done: Column, now: Column) -> Column:
        def pass_one(o: Column) -> Column:
            credit = F.least(F.lit(full), o["credit"] + now["second"] - done["at"])
            accepted = F.least(now["n"], F.floor(credit / F.lit(seconds_each)))
            return outcome(credit - accepted * seconds_each, o["refused"] + now["n"] - accepted)

        return F.struct(now["second"].alias("at"), F.transform(done["outcomes"], pass_one).alias("outcomes"))

    credits = F.when(F.col("rested"), F.array(F.lit(full))).otherwise(F.sequence(F.lit(0), F.lit(full)))
    start = F.struct(F.when(F.col("rested"), first).otherwise(F.col("before")).alias("at"), F.transform(credits, lambda c: outcome(c, F.lit(0))).alias("outcomes"))
    tables = hours.select("host", "run", "hour", "requests", F.aggregate("seconds", start, pass_second, lambda done: done["outcomes"]).alias("outcomes"))

    def pass_hour(done: Column, hour: Column) -> Column:
        found = F.element_at(hour["outcomes"], F.when(F.size(hour["outcomes"]) == 1, 1).otherwise(done["credit"].cast("int") + 1))
        counted = F.struct(hour["hour"].alias("hour"), hour["requests"].alias("requests"), found["refused"].alias("refused"))
        return F.struct(found["credit"].alias("credit"), F.concat(done["hours"], F.array(counted)).alias("hours"))

    none = F.struct(F.lit(full).cast("long").alias("credit"), F.array().cast("array<struct<hour:bigint,requests:bigint,refused:bigint>>").alias("hours"))
    chained = tables.groupBy("host", "run").agg(F.sort_array(F.collect_list(F.struct("hour", "requests", "outcomes"))).alias("tables"))
    counted = chained.select("host", F.inline(F.aggregate("tables", none, pass_hour, lambda done: done["hours"])))
    day = F.date_from_unix_date(F.floor(F.col("hour") / F.lit(24)).cast("int"))
    return counted.groupBy("host", day.alias("day")).agg(F.sum("requests").alias("requests"), F.sum("refused").alias("refused"))
