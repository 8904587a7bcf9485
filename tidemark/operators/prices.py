"""Property sale records: merging change records and price reports.

``price_paid`` holds add (A), change (C) and delete (D) records keyed by
``transaction_id``; the row with the largest ``id`` decides a transaction.
Reports over *current* sales start from :func:`merge_current`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.logtime import utc_date, utc_month_start
from tidemark.functions.postcodes import well_formed_postcode
from tidemark.operators.ranking import top_k_per_group
from tidemark.session import materialize

CURRENT_COLUMNS = (
    "transaction_id", "last_id", "price", "date_of_transfer", "postcode", "property_type",
    "paon", "saon", "street", "town_city", "district",
)
_CARRIED = (
    "price", "date_of_transfer", "postcode", "property_type", "old_new", "duration", "paon", "saon",
    "street", "locality", "town_city", "district", "county", "ppd_category_type", "record_status",
)


def _property() -> list[Column]:
    """What tells properties apart."""
    return [well_formed_postcode("postcode").alias("postcode"), F.col("paon"), F.col("saon"), F.upper(F.trim("street")).alias("street")]


def latest_records(sales: DataFrame) -> DataFrame:
    """The deciding record of each transaction, deletes included, with the columns of ``sales``.

    What a load adds to a table of sales: :func:`merge_current` over the latest records of several
    loads, in any order and with repeats, gives the same sales as over all their records.
    """
    return (
        sales.groupBy("transaction_id")
        .agg(F.max_by(F.struct(*sales.columns), "id").alias("_w"))
        .select("_w.*")
    )


def merge_current(sales: DataFrame, extra: bool = False) -> DataFrame:
    """Current sales: per transaction the row with the largest id, absent when it is a delete.

    One map-side combined aggregate (``max_by``) per transaction, so the
    merge costs one shuffle of partial winners and no sort.
    """
    carried = [c for c in _CARRIED if c in sales.columns]
    win = sales.groupBy("transaction_id").agg(
        F.max("id").alias("last_id"), F.max_by(F.struct(*carried), "id").alias("_w")
    )
    cur = win.where(F.col("_w.record_status") != "D").select("transaction_id", "last_id", "_w.*")
    cols = list(CURRENT_COLUMNS) + ([c for c in carried if c not in CURRENT_COLUMNS] if extra else [])
    return cur.select(*cols)


def checked(sales: DataFrame) -> DataFrame:
    """Sales with ``norm_postcode`` and ``reason``: null_price, bad_postcode or null for usable rows."""
    return sales.withColumn("norm_postcode", well_formed_postcode("postcode")).withColumn(
        "reason",
        F.when(F.col("price").isNull(), F.lit("null_price")).when(F.col("norm_postcode").isNull(), F.lit("bad_postcode")),
    )


def validation(sales: DataFrame) -> DataFrame:
    return checked(sales).select("id", "norm_postcode", "reason")


def monthly_by_district(current: DataFrame) -> DataFrame:
    return current.groupBy("district", utc_month_start("date_of_transfer").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price")
    )


def median_by_district(current: DataFrame) -> DataFrame:
    """Exact median per district; ``median`` keeps one count per distinct price, map-side combined."""
    return (
        current.where(F.col("price").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("sales"), F.median("price").cast("double").alias("median_price"))
    )


def approx_quantiles_by_county(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        current.where(F.col("price").isNotNull())
        .groupBy("county")
        .agg(q.alias("q"))
        .select(
            "county",
            F.col("q")[0].cast("double").alias("p10"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p90"),
        )
    )


def yoy_change(current: DataFrame) -> DataFrame:
    """Average price per (district, year) and percent change from the previous calendar year.

    The previous year comes from ``lag`` over the district's yearly rows (a
    handful per district), used only when it is exactly the year before.
    """
    yearly = (
        current.where(F.col("price").isNotNull())
        .groupBy("district", F.year(utc_date("date_of_transfer")).alias("year"))
        .agg(F.avg("price").alias("avg_price"))
    )
    w = Window.partitionBy("district").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_price").over(w))
    return yearly.select(
        "district", "year", "avg_price", (F.lit(100.0) * (F.col("avg_price") / prev - 1)).alias("pct_change")
    )


def top_streets_by_price(current: DataFrame, k: int = 5, min_sales: int = 5) -> DataFrame:
    street = F.upper(F.trim("street"))
    groups = (
        current.where(F.col("price").isNotNull() & F.col("street").isNotNull())
        .groupBy("town_city", street.alias("street"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))
        .where(F.col("sales") >= min_sales)
    )
    return top_k_per_group(groups, ["town_city"], [F.desc("avg_price"), F.asc("street")], k).select(
        "town_city", "rank", "street", "sales", "avg_price"
    )


def repeat_sales(current: DataFrame) -> DataFrame:
    """Properties with at least two current sales, with first and last dates and prices."""
    prop = current.select(*_property(), "date_of_transfer", "last_id", "price").where(F.col("postcode").isNotNull())
    order = F.struct("date_of_transfer", "last_id")
    return (
        prop.groupBy("postcode", "paon", "saon", "street")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.min("date_of_transfer").alias("first_date"),
            F.max("date_of_transfer").alias("last_date"),
            F.min_by("price", order).alias("first_price"),
            F.max_by("price", order).alias("last_price"),
        )
        .where(F.col("sales") >= 2)
    )


def rolling_3m(current: DataFrame) -> DataFrame:
    """Trailing three-calendar-month average price for each (district, month) with sales.

    Each month's sum and count are spread to itself and the next two months,
    then summed; a month is reported when it had sales of its own.  A fixed
    fan-out of three, with no per-district window over rows and no join.
    """
    monthly = (
        current.where(F.col("price").isNotNull())
        .groupBy("district", utc_month_start("date_of_transfer").alias("month"))
        .agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    spread = monthly.select(
        "district",
        F.inline(
            F.array(*[F.struct(F.add_months("month", i).alias("month"), F.lit(i == 0).alias("_own")) for i in range(3)])
        ),
        "_s",
        "_n",
    )
    rolled = spread.groupBy("district", "month").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("sales_3m"), F.max("_own").alias("_own")
    )
    return rolled.where(F.col("_own")).select(
        "district",
        "month",
        F.col("sales_3m").cast("bigint").alias("sales_3m"),
        (F.col("_s") / F.col("sales_3m")).alias("avg_3m"),
    )


def street_average(sales: DataFrame) -> DataFrame:
    """``street, avg_price`` over rows as given (no merge)."""
    return sales.groupBy("street").agg(F.avg("price").alias("avg_price"))


def street_average_by_district(sales: DataFrame) -> DataFrame:
    norm = well_formed_postcode("postcode")
    return (
        sales.select(F.split(norm, " ")[0].alias("outward"), "street", "price")
        .where(F.col("outward").isNotNull())
        .groupBy("outward", "street")
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))
    )


def located_sales(current: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Current sales with a price, with ``lat`` and ``lon`` of their postcode as exact decimals.

    ``postcodes`` is the projected postcode table (``pk, postcode, latitude, longitude``).
    When several postcode rows share a postcode, the smallest pk wins.  Other sales are left out.
    """
    lat = F.col("latitude").try_cast("decimal(38,18)")
    lon = F.col("longitude").try_cast("decimal(38,18)")
    located = (
        postcodes.select("pk", "postcode", lat.alias("lat"), lon.alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.min_by(F.struct("lat", "lon"), "pk").alias("_c"))
        .select("postcode", "_c.*")
    )
    sales = current.where(F.col("price").isNotNull()).withColumn("postcode", well_formed_postcode("postcode"))
    return sales.where(F.col("postcode").isNotNull()).join(located, "postcode")


def grid_summary(current: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Mean current price per 0.1-degree cell; cell edges are exact, as coordinates are decimals."""
    def cell(c):
        return (F.floor(F.col(c) * 10) / 10).cast("double")

    return (
        located_sales(current, postcodes)
        .groupBy(cell("lat").alias("lat_cell"), cell("lon").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))
    )


EARTH_RADIUS_KM = 6371.0
_CELL_DEGREES = 0.02


def places_within(places: DataFrame, km: float) -> DataFrame:
    """``lat, lon, near_lat, near_lon`` for every two places at most ``km`` apart, each with itself too.

    Each place looks only into the grid cells that a circle of ``km`` around it touches.
    """
    reach = km / EARTH_RADIUS_KM
    lat, lon = F.radians("lat"), F.radians("lon")
    high = F.lit(float(np.degrees(reach)) + 1e-9)
    # Near a pole the circle holds all longitudes.
    wide = F.when(F.abs(F.cos(lat)) > np.sin(reach), F.degrees(F.asin(np.sin(reach) / F.abs(F.cos(lat)))) + 1e-9).otherwise(180.0)
    around = round(360 / _CELL_DEGREES)

    def cell(c):
        return F.floor(c / _CELL_DEGREES)

    rows = F.sequence(cell(F.col("lat") - high), cell(F.col("lat") + high))
    columns = F.array_distinct(F.transform(F.sequence(cell(F.col("lon") - wide), cell(F.col("lon") + wide)), lambda x: F.pmod(x, F.lit(around))))
    looking = places.select("lat", "lon", F.explode(rows).alias("_row"), columns.alias("_columns")).select(
        "lat", "lon", "_row", F.explode("_columns").alias("_column")
    )
    there = places.select(
        F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
        cell(F.col("lat")).alias("_row"), F.pmod(cell(F.col("lon")), F.lit(around)).alias("_column"),
    )
    near_lat, near_lon = F.radians("near_lat"), F.radians("near_lon")
    chord = F.pow(F.sin((near_lat - lat) / 2), 2) + F.cos(lat) * F.cos(near_lat) * F.pow(F.sin((near_lon - lon) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return looking.join(there, ["_row", "_column"]).where(distance <= km).select("lat", "lon", "near_lat", "near_lon")


def comparable_sales(current: DataFrame, postcodes: DataFrame, km: float = 1.0, days: int = 365) -> DataFrame:
    """``transaction_id, price, comparables, avg_price``: each sale against like ones nearby in the ``days`` before.

    Sales are first added up per place, property type and day, so pairs are formed between places,
    never between sales.  Every place receives the daily sums of the places around it, and a sliding
    window over days adds them up.
    """
    sales = materialize(located_sales(current, postcodes).select(
        "transaction_id", "price", "property_type", F.unix_date(utc_date("date_of_transfer")).alias("_day"),
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
    ))
    daily = sales.groupBy("lat", "lon", "property_type", "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_total"))
    from_near = places_within(sales.select("lat", "lon").distinct(), km).join(
        daily.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"}), ["near_lat", "near_lon"]
    )
    before = Window.partitionBy("lat", "lon", "property_type").orderBy("_day").rangeBetween(-days, -1)
    sums = (
        from_near.groupBy("lat", "lon", "property_type", "_day")
        .agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
        .select("lat", "lon", "property_type", "_day", F.sum("_n").over(before).alias("_n"), F.sum("_total").over(before).alias("_total"))
    )
    # A place is near itself, so every sale finds its day there.
    return sales.join(sums, ["lat", "lon", "property_type", "_day"], "left").select(
        "transaction_id", "price", F.coalesce("_n", F.lit(0)).cast("bigint").alias("comparables"), (F.col("_total") / F.col("_n")).alias("avg_price")
    )


def resale_changes(current: DataFrame) -> DataFrame:
    """``year_1, year_2, pairs, change``: successive sales of one property in different years.

    ``change`` is the sum of the logarithms of their price ratios.  Of a property's sales within a year only
    the first and the last matter, so each property has at most one row per year in the window.
    """
    order = F.struct("date_of_transfer", "last_id")
    yearly = (
        current.where("price > 0")
        .select(*_property(), "price", "date_of_transfer", "last_id", F.year(utc_date("date_of_transfer")).alias("year"))
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode", "paon", "saon", "street", "year")
        .agg(F.min_by("price", order).alias("_first"), F.max_by("price", order).alias("_last"))
    )
    later = Window.partitionBy("postcode", "paon", "saon", "street").orderBy("year")
    pairs = yearly.select(
        F.col("year").alias("year_1"), F.lead("year").over(later).alias("year_2"),
        F.log(F.lead("_first").over(later) / F.col("_last")).alias("_change"),
    )
    return pairs.where("year_2 is not null").groupBy("year_1", "year_2").agg(F.count(F.lit(1)).alias("pairs"), F.sum("_change").alias("change"))


def repeat_sale_index(current: DataFrame) -> DataFrame:
    """``year, index_value, pairs``: house prices by year, 100 in the first, from properties sold again.

    The index is the least-squares fit to all :func:`resale_changes`.  Years that no chain of pairs
    links to the first one are left out.  Only sums per pair of years reach the driver.
    """
    changes = resale_changes(current).collect()
    years = sorted({y for r in changes for y in (r.year_1, r.year_2)})[:1]
    while more := {y for r in changes for y in (r.year_1, r.year_2) if {r.year_1, r.year_2} & set(years)} - set(years):
        years += more
    years.sort()
    at = {year: i for i, year in enumerate(years)}
    weights, target, pairs = np.zeros((len(years), len(years))), np.zeros(len(years)), [0] * len(years)
    for r in changes:
        if r.year_1 in at:
            one, two = at[r.year_1], at[r.year_2]
            weights[[one, two], [one, two]] += r.pairs
            weights[[one, two], [two, one]] -= r.pairs
            target[one] -= r.change
            target[two] += r.change
            pairs[one] += r.pairs
            pairs[two] += r.pairs
    levels = [0.0, *np.linalg.solve(weights[1:, 1:], target[1:])]
    rows = [(year, float(100 * np.exp(level)), n) for year, level, n in zip(years, levels, pairs)]
    return current.sparkSession.createDataFrame(rows, "year int, index_value double, pairs bigint")
