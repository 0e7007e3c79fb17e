"""Profiling jobs over the raw feed as landed (no cleaning unless stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import numeric, times
from scorewright.operators import profile
from scorewright.sources.tables import raw_transactions

SUMMARY_COLUMNS = ["amount", "value", "country_code", "pricing_strategy"]
COUNT_COLUMNS = [
    "currency_code",
    "country_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
    "fraud_result",
]
TOP_COLUMNS = ["currency_code", "provider_id", "product_id", "product_category", "channel_id", "fraud_result"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_overview(raw_transactions(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(raw_transactions(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(raw_transactions(spark, data_dir), SUMMARY_COLUMNS)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(raw_transactions(spark, data_dir), SUMMARY_COLUMNS, approximate=True)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(profile.abs_values(raw_transactions(spark, data_dir)))


def log_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(profile.log_values(raw_transactions(spark, data_dir)))


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    return profile.kernel_density(profile.abs_values(raw), "value").unionByName(
        profile.kernel_density(profile.log_values(raw), "log_value")
    )


def value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(raw_transactions(spark, data_dir), "value")


def approx_value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(raw_transactions(spark, data_dir), "value", approximate=True)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_counts(raw_transactions(spark, data_dir), COUNT_COLUMNS)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_cardinality(raw_transactions(spark, data_dir), TOP_COLUMNS)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_category_cardinality(
        raw_transactions(spark, data_dir), TOP_COLUMNS + ["customer_id"]
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_volume(raw_transactions(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_volume(raw_transactions(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_volume(raw_transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    vars_ = profile.correlation_variables(raw_transactions(spark, data_dir))
    return profile.correlation_matrix(vars_, profile.CORRELATION_VARIABLES)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_categories(profile.category_counts(raw_transactions(spark, data_dir), TOP_COLUMNS))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_correlations(correlation_matrix(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first lines in landing order (a distributed top-n on row_seq)."""
    return raw_transactions(spark, data_dir).orderBy("row_seq").limit(n)


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = profile.parsed_times(raw_transactions(spark, data_dir))
    date = times.utc_date(F.col("ts"))
    return rows.select("row_seq", times.weekday_name(date).alias("day_name"), date.alias("event_date"))


def log_value(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    return raw.select("row_seq", numeric.log_value(F.col("value")).alias("log_value"))


PROFILE_SECTIONS = {
    "table_overview": table_overview,
    "missing_values": missing_values,
    "numeric_summary": numeric_summary,
    "value_histogram": value_histogram,
    "log_value_histogram": log_value_histogram,
    "value_density": value_density,
    "value_box_stats": value_box_stats,
    "category_counts": category_counts,
    "category_cardinality": category_cardinality,
    "top_categories": top_categories,
    "daily_volume": daily_volume,
    "hourly_volume": hourly_volume,
    "weekday_volume": weekday_volume,
    "correlation_matrix": correlation_matrix,
    "top_correlations": top_correlations,
    "preview_rows": preview_rows,
}


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every profile section, write each as a table; return the index.

    The index has one row per section: its name, row count and path.
    """
    out = workspace.run_dir(spark, "profile_transactions")
    index = []
    for name, job in PROFILE_SECTIONS.items():
        path = f"{out}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, rows long, path string")
