"""Property-sale queries over the ``price_paid`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import model as M
from tidemark.operators import prices as P
from tidemark.plans.jobs import street_average_price_job
from tidemark.session import read_table, scratch_path
from tidemark.operators.listings import match_properties
from tidemark.operators.pricelevels import level_periods
from tidemark.sinks.files import read_csv, write_csv
from tidemark.sinks.loads import read_loads, write_load
from tidemark.sources.cells import POSTCODES_CATALOG, project
from tidemark.sources.jdbc import prefix_scan

PREFIX_SCAN_COLUMNS = ("id", "transaction_id", "price", "date_of_transfer", "postcode", "street", "record_status")
EXPORT_COLUMNS = ("id", "postcode", "street", "price")
EXPORT_SCHEMA = "id bigint, postcode string, street string, price bigint"


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_paid")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.merge_current(_sales(spark, tables_dir), extra=True)


def merge_load(spark: SparkSession, sales: DataFrame, table: str, load: str) -> DataFrame:
    """Apply one load of change records to the sales table in folder ``table``; returns the current sales.

    The load adds the latest record of each transaction it names, deletes included.  The current
    sales are the latest records over all loads, so repeated loads change nothing and a late
    older record does not undo a newer one.
    """
    write_load(P.latest_records(sales), table, load)
    return P.merge_current(read_loads(spark, table, sales.schema))


def price_paid_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_load(spark, _sales(spark, tables_dir), f"{scratch_path(spark, 'price_paid_merge')}/sales", "first")


def price_paid_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a reason go to a quarantine folder, the rest onward with normalized postcodes."""
    out = scratch_path(spark, "price_paid_validation")
    sales = _sales(spark, tables_dir)
    checked = P.checked(sales)
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    usable = checked.where(F.col("reason").isNull()).withColumn("postcode", F.col("norm_postcode"))
    usable.select(*sales.columns).write.parquet(f"{out}/valid")
    return P.validation(sales)


def price_monthly_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.monthly_by_district(_current(spark, tables_dir))


def price_median_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.median_by_district(_current(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_quantiles_by_county(_current(spark, tables_dir))


def price_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.yoy_change(_current(spark, tables_dir))


def top_streets_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_streets_by_price(_current(spark, tables_dir))


def repeat_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeat_sales(_current(spark, tables_dir))


def price_rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rolling_3m(_current(spark, tables_dir))


def street_average_price_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.street_average_by_district(_sales(spark, tables_dir))


def _postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project(read_table(spark, tables_dir, "postcode_cells"), POSTCODES_CATALOG)


def price_grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.grid_summary(_current(spark, tables_dir), _postcodes(spark, tables_dir))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current sale against like properties sold within 1 km in the year before."""
    return P.comparable_sales(_current(spark, tables_dir), _postcodes(spark, tables_dir))


def sale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly house prices as an index, from properties sold more than once."""
    return P.repeat_sale_index(_current(spark, tables_dir))


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on current sales and score the held-out ones."""
    return M.score_held_out(_current(spark, tables_dir))


def jdbc_prefix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose postcode starts with CM2; the filter is pushed into the scan."""
    return prefix_scan(_sales(spark, tables_dir).select(*PREFIX_SCAN_COLUMNS), "postcode", "CM2")


def street_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price per street for CM2 postcodes, also written as one CSV with header."""
    sales = _sales(spark, tables_dir).select("postcode", "street", "price")
    return street_average_price_job(sales, f"{scratch_path(spark, 'street_average_price')}/csv")


def property_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sold property behind each estate agent's listing, and the price it then fetched."""
    return match_properties(read_table(spark, tables_dir, "sale_listings"), _current(spark, tables_dir))


def price_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a district's price level shifted, and the level in between."""
    return level_periods(_current(spark, tables_dir))


def csv_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV with header; a second write to the same folder must fail and change nothing."""
    out = f"{scratch_path(spark, 'csv_with_header')}/csv"
    rows = _sales(spark, tables_dir).select(*EXPORT_COLUMNS)
    write_csv(rows, out, header=True, mode="errorifexists", num_files=1)
    try:
        write_csv(rows, out, header=True, mode="errorifexists", num_files=1)
    except Exception as err:  # the refusal is the expected outcome
        if "already exists" not in str(err).lower() and "path_already_exists" not in str(err).lower():
            raise
    else:
        raise RuntimeError("a second write to an existing folder was not refused")
    return read_csv(spark, out, EXPORT_SCHEMA, header=True)


# SQL stating what the queries above return (DuckDB, with each table as a view of its name).
CURRENT_SALES_SQL = """
SELECT transaction_id, id AS last_id, price, date_of_transfer, postcode, property_type, paon, saon, street,
       town_city, district
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY id DESC) AS rn FROM price_paid)
WHERE rn = 1 AND record_status <> 'D'
"""

MEDIAN_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS sales, CAST(median(price) AS DOUBLE) AS median_price
FROM ({CURRENT_SALES_SQL}) WHERE price IS NOT NULL GROUP BY district
"""

MONTHLY_BY_DISTRICT_SQL = f"""
SELECT district, CAST(date_trunc('month', timezone('UTC', date_of_transfer)) AS DATE) AS month,
       count(*) AS sales, avg(price) AS avg_price
FROM ({CURRENT_SALES_SQL}) GROUP BY 1, 2
"""

YOY_CHANGE_SQL = f"""
WITH y AS (
  SELECT district, CAST(year(timezone('UTC', date_of_transfer)) AS INTEGER) AS year, avg(price) AS avg_price
  FROM ({CURRENT_SALES_SQL}) WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT a.district, a.year, a.avg_price, 100 * (a.avg_price / b.avg_price - 1) AS pct_change
FROM y a LEFT JOIN y b ON a.district = b.district AND b.year = a.year - 1
"""

ROLLING_3M_SQL = f"""
WITH m AS (
  SELECT district, CAST(date_trunc('month', timezone('UTC', date_of_transfer)) AS DATE) AS month,
         sum(price) AS s, count(*) AS n
  FROM ({CURRENT_SALES_SQL}) WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT a.district, a.month, sum(b.n) AS sales_3m, sum(b.s) / sum(b.n) AS avg_3m
FROM m a JOIN m b ON a.district = b.district AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY 1, 2
"""

TOP_STREETS_SQL = f"""
SELECT town_city, CAST(rank AS INTEGER) AS rank, street, sales, avg_price FROM (
  SELECT town_city, street, sales, avg_price,
         row_number() OVER (PARTITION BY town_city ORDER BY avg_price DESC, street) AS rank
  FROM (SELECT town_city, upper(trim(street)) AS street, count(*) AS sales, avg(price) AS avg_price
        FROM ({CURRENT_SALES_SQL}) WHERE price IS NOT NULL AND street IS NOT NULL GROUP BY 1, 2)
  WHERE sales >= 5)
WHERE rank <= 5
"""

PREFIX_SCAN_SQL = """
SELECT id, transaction_id, price, date_of_transfer, postcode, street, record_status
FROM price_paid WHERE starts_with(postcode, 'CM2')
"""

STREET_AVERAGE_SQL = """
SELECT street, avg(price) AS avg_price FROM price_paid WHERE starts_with(postcode, 'CM2') GROUP BY street
"""

_NORM_POSTCODE = """(
  SELECT CASE WHEN regexp_full_match(p, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}') THEN p END
  FROM (SELECT left(s, greatest(length(s) - 3, 0)) || ' ' || right(s, 3) AS p
        FROM (SELECT replace(upper(regexp_replace(postcode, '^\\s+|\\s+$', '', 'g')), ' ', '') AS s)))"""

STREET_AVERAGE_BY_DISTRICT_SQL = f"""
SELECT split_part(pc, ' ', 1) AS outward, street, count(*) AS sales, avg(price) AS avg_price
FROM (SELECT {_NORM_POSTCODE} AS pc, street, price FROM price_paid)
WHERE pc IS NOT NULL GROUP BY 1, 2
"""

VALIDATION_SQL = f"""
SELECT id, pc AS norm_postcode,
       CASE WHEN price IS NULL THEN 'null_price' WHEN pc IS NULL THEN 'bad_postcode' END AS reason
FROM (SELECT id, price, {_NORM_POSTCODE} AS pc FROM price_paid)
"""
