"""Jobs over the shop sales export (``sale_records``).

Columns: ``id``, ``name`` (seller), ``sales``, ``discount``, ``state`` (region code)
and ``sale_date`` as text.  Dates are read by ``parse_date_text``; rows whose text is
not a date fall into no period.  Period comparisons use exclusive bounds and a
previous range one calendar year earlier (29 February moves to 1 March).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.dates import DateRange, parse_date_text, previous_year
from keytally.operators.aggregates import growth_percent, period_sums, year_on_year
from keytally.operators.transforms import filter_date_range
from keytally.sources.tables import SALE_RECORDS, read_table

DEFAULT_RANGE = DateRange.of("2015-01-01", "2015-12-31")
YEAR_TO_DATE = DateRange.of("2015-12-31 18:00", "2016-02-29 12:00")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALE_RECORDS)


def with_sale_day(df: DataFrame, out: str = "day") -> DataFrame:
    return df.withColumn(out, parse_date_text("sale_date"))


def coerce_sale_dates(df: DataFrame) -> DataFrame:
    """``id``, ``sales`` and ``sale_date`` as a DATE (NULL when not a date)."""
    return df.select("id", "sales", parse_date_text("sale_date").alias("sale_date"))


def sales_in_range(df: DataFrame, rng: DateRange = DEFAULT_RANGE) -> DataFrame:
    """Sales whose date lies strictly inside ``rng``."""
    typed = df.select("id", parse_date_text("sale_date").alias("sale_date"))
    return filter_date_range(typed, "sale_date", rng)


def period_totals(df: DataFrame, rng: DateRange = DEFAULT_RANGE, group: str | None = None
                  ) -> DataFrame:
    """``cur`` and ``prev`` totals, over the table or per ``group``."""
    cols = ["sales", "sale_date"] + ([group] if group else [])
    return period_sums(with_sale_day(df.select(*cols)), "day", "sales", rng, group or ())


def growth(df: DataFrame, rng: DateRange = DEFAULT_RANGE, group: str | None = None,
           out: str = "growth") -> DataFrame:
    """Year-on-year growth in percent, over the table (one row) or per ``group``."""
    cols = ["sales", "sale_date"] + ([group] if group else [])
    return year_on_year(with_sale_day(df.select(*cols)), "day", "sales", rng, group or (),
                        out=out)


def previous_year_dates(df: DataFrame) -> DataFrame:
    """Each distinct valid sale date with the same day one year earlier."""
    days = df.select(parse_date_text("sale_date").alias("sale_date")).filter(
        F.col("sale_date").isNotNull()
    ).distinct()
    return days.select("sale_date", previous_year("sale_date").alias("prev_date"))


def daily_totals(df: DataFrame) -> DataFrame:
    """Per valid sale date: the sum of sales (NULL if all NULL) and the row count."""
    typed = df.select(parse_date_text("sale_date").alias("sale_date"), "sales")
    return typed.filter(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.sum("sales").alias("total"), F.count(F.lit(1)).alias("n")
    )


def unreadable_dates(df: DataFrame) -> DataFrame:
    """Rows whose sale date is NULL or not readable, as stored."""
    return df.filter(parse_date_text("sale_date").isNull()).select("id", "sale_date")


def refunds_by_state(df: DataFrame, rng: DateRange = DEFAULT_RANGE) -> DataFrame:
    """Per region code: refund rows (negative sales) and their total in the range and
    in the same range a year earlier, to read growth against refunds."""
    prev = rng.previous_year()
    day = parse_date_text("sale_date")
    refund = F.col("sales") < 0
    typed = df.select("state", "sales", day.alias("day"))
    cur_in, prev_in = rng.contains(F.col("day")), prev.contains(F.col("day"))
    return typed.groupBy("state").agg(
        F.count_if(cur_in & refund).alias("cur_refunds"),
        F.coalesce(F.sum(F.when(cur_in & refund, F.col("sales"))), F.lit(0.0)).alias("cur_refund_total"),
        F.count_if(prev_in & refund).alias("prev_refunds"),
        F.coalesce(F.sum(F.when(prev_in & refund, F.col("sales"))), F.lit(0.0)).alias("prev_refund_total"),
    )


def sales_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region code: the number of non-NULL sales and approximate quartiles."""
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    present = df.select("state", "sales").filter(F.col("sales").isNotNull())
    return present.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"),
    )


def growth_to_date(df: DataFrame, rng: DateRange = YEAR_TO_DATE) -> DataFrame:
    """Totals from the start of the year up to a moment, those of the same span one year
    earlier, and the growth in percent.  Either bound may be a date or have a time of day."""
    return period_totals(df, rng).select("cur", "prev", growth_percent(F.col("cur"), F.col("prev")).alias("growth"))


def sales_subtotals(df: DataFrame) -> DataFrame:
    """Totals by seller, region and month with every subtotal and the grand total.

    ``by_name``, ``by_state`` and ``by_month`` tell which fields a row is broken down by, since
    NULL is also a value.  Sales are summed for each full combination first, so the eight
    groupings only see those sums.
    """
    fields = ["name", "state", "month"]
    month = F.trunc(parse_date_text("sale_date"), "MM")
    full = df.select("name", "state", month.alias("month"), "sales").groupBy(*fields).agg(
        F.sum("sales").alias("sales"), F.count("*").alias("rows"))
    grouped = [(F.grouping(f) == 0).alias(f"by_{f}") for f in fields]
    return full.cube(*fields).agg(*grouped, F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total"), F.sum("rows").alias("n"))


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def sale_date_coerce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_sale_dates(sales(spark, data_dir))


def date_range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_in_range(sales(spark, data_dir), DEFAULT_RANGE)


def period_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_totals(sales(spark, data_dir), DEFAULT_RANGE)


def year_on_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth(sales(spark, data_dir), DEFAULT_RANGE)


def previous_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_year_dates(sales(spark, data_dir))


def period_sums_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_totals(sales(spark, data_dir), DEFAULT_RANGE, "state")


def year_on_year_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth(sales(spark, data_dir), DEFAULT_RANGE, "state")


def year_on_year_by_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth(sales(spark, data_dir), DEFAULT_RANGE, "name")


def daily_sales_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(sales(spark, data_dir))


def sale_date_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreadable_dates(sales(spark, data_dir))


def refunds_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds_by_state(sales(spark, data_dir), DEFAULT_RANGE)


def approx_sales_quantiles_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_quartiles(sales(spark, data_dir))


def year_to_date_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_to_date(sales(spark, data_dir))


def sales_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_subtotals(sales(spark, data_dir))
