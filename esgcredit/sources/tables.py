"""Explicit schemas and readers for the input tables.

Every scan names its schema, so no inference pass runs over the data and a
changed upstream layout fails loudly instead of silently re-typing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("shortname", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("quote_type", T.StringType()),
])

TICKER_MAP_SCHEMA = T.StructType([
    T.StructField("entry_no", T.LongType()),
    T.StructField("organization_number", T.StringType()),
    T.StructField("issuer_name", T.StringType()),
    T.StructField("yahoo_ticker", T.StringType()),
    T.StructField("notes", T.StringType()),
])

CANDIDATE_TYPE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("shortname", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("quote_type", T.StringType()),
])

SEARCH_RESULTS_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("organization_number", T.StringType()),
    T.StructField("issuer_name", T.StringType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("candidates", T.ArrayType(CANDIDATE_TYPE)),
])

STATEMENT_LINES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("line_item", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

RUN_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_file", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("true_label", T.StringType()),
    T.StructField("predicted_label", T.StringType()),
    T.StructField("prob_high_yield", T.DoubleType()),
    T.StructField("prob_investment_grade_high_risk", T.DoubleType()),
    T.StructField("prob_investment_grade_low_risk", T.DoubleType()),
])

RUN_IMPORTANCES_SCHEMA = T.StructType([
    T.StructField("run_file", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

SCHEMAS = {
    "rating_feed": FEED_SCHEMA,
    "esg_feed": FEED_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "ticker_map": TICKER_MAP_SCHEMA,
    "search_results": SEARCH_RESULTS_SCHEMA,
    "statement_lines": STATEMENT_LINES_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
    "run_importances": RUN_IMPORTANCES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row work (JSON documents).
CPU_HEAVY = ("rating_feed", "esg_feed")


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows evenly over at least as many partitions as the cluster has cores.

    The number of splits doesn't tell how many tasks get rows: a Parquet row group
    belongs to one split as a whole, so the other splits of its file may be empty."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table (Parquet) with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread_rows(df) if name in CPU_HEAVY else df


class Tables:
    """Lazy accessor for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
