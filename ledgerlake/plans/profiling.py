"""Profiles of the rental hours: descriptive statistics, null counts, histograms,
kernel density and approximate percentiles, each a distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.stats import approx_quantiles, describe, histogram, kernel_density, null_profile
from ledgerlake.sources.tables import Tables

# Columns profiled for both splits, and those only known for training hours.
SHARED_COLUMNS = ("season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed")
TRAIN_ONLY_COLUMNS = ("casual", "registered", "count")
PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def rental_profile(hours: DataFrame) -> DataFrame:
    """Descriptive statistics per (split, column); counts are profiled for training hours only."""
    split = F.when(F.col("count").isNotNull(), "train").otherwise("test")
    labelled = hours.withColumn("split", split)
    columns = [*SHARED_COLUMNS, *TRAIN_ONLY_COLUMNS]
    stats = describe(labelled, columns, ["split"])
    return stats.filter((F.col("split") == "train") | ~F.col("column").isin(*TRAIN_ONLY_COLUMNS))


def rental_series(hours: DataFrame) -> DataFrame:
    """(series, value) rows: counts, their natural log (positive counts) and wind speed."""
    count = hours.select(F.lit("count").alias("series"), F.col("count").cast("double").alias("value"))
    log_count = hours.filter(F.col("count") > 0).select(
        F.lit("log_count").alias("series"), F.log(F.col("count").cast("double")).alias("value"))
    wind = hours.select(F.lit("windspeed").alias("series"), F.col("windspeed").alias("value"))
    return count.unionByName(log_count).unionByName(wind)


def run_rental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics per numeric rental column, for training and forecast hours."""
    return rental_profile(Tables(spark, tables_dir).rental_hours)


def run_rental_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, type and non-null count per column of the rental table."""
    return null_profile(Tables(spark, tables_dir).rental_hours)


def run_rental_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of counts, log counts and wind speed."""
    return histogram(rental_series(Tables(spark, tables_dir).rental_hours), bins=20)


def run_rental_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of hourly counts on a 100-point grid."""
    return kernel_density(Tables(spark, tables_dir).rental_hours, "count", points=100)


def run_rental_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of counts and temperature."""
    hours = Tables(spark, tables_dir).rental_hours
    return approx_quantiles(hours, ["count", "temp"], PERCENTILES)
