"""Units of each item that will ship in the next four weeks, for purchasing.

A linear model of ln(1 + units) is learned from earlier four-week periods: what an item
sold in a period, against what it had sold in the weeks before.  It shrinks one-off peaks
and gaps towards the item's longer record, which repeating the last period does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import kits
from ledgerlake.session import computed_once
from ledgerlake.sources.tables import Tables

PERIOD_DAYS = 28
# Periods before a cut-off that describe an item, and periods learned from.
PAST_PERIODS = 6
LEARNED_PERIODS = 4
FORECAST_START = dt.date(2020, 12, 1)
FEATURES = ["week", *[f"period_{i}" for i in range(PAST_PERIODS)], "record"]


def sales_before(daily: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """Per item and cut-off: logs of the units sold in the periods before it, and ``next``, the units of the period from it on.

    ``daily`` has ``item_id``, ``day`` and ``units``.  Items without a line before a cut-off
    are left out there.
    """
    rows = daily.withColumn("cut", F.explode(F.lit(cuts))).withColumn("ago", F.datediff("cut", "day"))
    ago = F.col("ago")

    def sold(first: int, last: int):
        return F.coalesce(F.sum(F.when(ago.between(first, last), F.col("units"))), F.lit(0.0))

    periods = [F.log1p(sold(i * PERIOD_DAYS + 1, (i + 1) * PERIOD_DAYS)).alias(f"period_{i}") for i in range(PAST_PERIODS)]
    return (rows.groupBy("item_id", "cut")
            .agg(F.log1p(sold(1, 7)).alias("week"), *periods, F.log1p(sold(1, PAST_PERIODS * PERIOD_DAYS)).alias("record"),
                 sold(1, PERIOD_DAYS).alias("last"), sold(1 - PERIOD_DAYS, 0).alias("next"), F.max("ago").alias("oldest"))
            .filter("oldest > 0").drop("oldest"))


def item_sales_forecast(daily: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Forecast ``units`` of the period from ``start`` for every item sold before; later days have no influence.

    If nothing was sold before the periods to learn from, an item repeats its last period.
    """
    known = computed_once(daily.filter(F.col("day") < F.lit(start)))
    cuts = [start - dt.timedelta(PERIOD_DAYS * i) for i in range(1, LEARNED_PERIODS + 1)]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assembler.transform(computed_once(sales_before(known, cuts).withColumn("label", F.log1p("next"))))
    now = assembler.transform(sales_before(known, [start]))
    if examples.isEmpty():
        return now.select("item_id", F.col("last").alias("units"))
    model = LinearRegression(regParam=1e-3, elasticNetParam=0.0, solver="normal").fit(examples)
    return model.transform(now).select("item_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("units"))


def forecast_errors(daily: DataFrame, start: dt.date = FORECAST_START - dt.timedelta(PERIOD_DAYS)) -> DataFrame:
    """Errors on a period that is known: one row with ``n_items`` and the root mean square errors of ln(1 + units).

    ``error_model`` is that of the forecast, ``error_repeat`` that of repeating each item's last period.
    """
    known = sales_before(daily, [start]).select("item_id", "last", "next").join(item_sales_forecast(daily, start), "item_id")

    def error(guess: str):
        return F.sqrt(F.avg(F.pow(F.log1p(guess) - F.log1p("next"), 2)))

    return known.agg(F.count("*").alias("n_items"), error("units").alias("error_model"), error("last").alias("error_repeat"))


# ---------------------------------------------------------------- jobs


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    shipped = kits.shipped_item_lines(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists)
    return computed_once(shipped.groupBy("item_id", "day").agg(F.sum("units").alias("units")))


def run_item_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each item that will ship in the four weeks after the recorded sales."""
    return item_sales_forecast(_daily(spark, tables_dir))


def run_item_sales_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error of the last four recorded weeks, against repeating the four weeks before."""
    return forecast_errors(_daily(spark, tables_dir))
