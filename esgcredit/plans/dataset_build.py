"""From the raw feeds to the final modelling table, with files between the stages.

Each stage writes a file that people can open and the next stage reads back:

1. curated ESG rows with their issuer's latest rating (CSV, all columns text);
2. the labelled issuer-year panel (CSV);
3. the ticker map, with blank tickers filled in two passes (JSON lists);
4. the panel with financial ratios, validated (CSV).

A stage can be repeated, or its file corrected by hand, without running the
earlier ones again.  Reports on what the stages did lie beside the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from esgcredit.operators import linking, panel, profile, statements
from esgcredit.plans.pipeline import CreditData, validate_modelling_table
from esgcredit.session import job_path
from esgcredit.sources import sinks
from esgcredit.sources.exchange import read_csv, read_json_list, write_csv, write_json_list
from esgcredit.sources.tables import SEARCH_RESULTS_SCHEMA, TICKER_MAP_SCHEMA, Tables

KEY = ["organization_number", "period_year"]


def panel_from_csv(curated: DataFrame, path: str) -> DataFrame:
    """Write curated rows as CSV and build the panel from that file."""
    write_csv(curated, path, order=["OrganizationNumber", F.coalesce("To", F.lit("")), *panel.ARRIVAL_ORDER])
    return panel.build_panel(read_csv(curated.sparkSession, path, curated.schema))


def fill_ticker_map(spark: SparkSession, map_path: str, searches_path: str, out: str) -> DataFrame:
    """Fill blank tickers of a map from stored searches, both JSON list files.

    The first pass takes Stockholm listings, the second the best other candidate.
    Writes the filled map as a JSON list and the outcomes of both passes.
    """
    searches = read_json_list(spark, searches_path, SEARCH_RESULTS_SCHEMA)
    entries, outcomes = read_json_list(spark, map_path, TICKER_MAP_SCHEMA), None
    for number, fill in enumerate((linking.apply_exchange_suggestions, linking.apply_ticker_shortlist), 1):
        sinks.write_parquet(fill(entries, searches), f"{out}/pass_{number}")
        filled = spark.read.parquet(f"{out}/pass_{number}")
        counts = linking.outcome_counts(filled).select(F.lit(number).alias("pass"), "outcome", "n")
        entries, outcomes = filled.drop("outcome"), counts if outcomes is None else outcomes.union(counts)
    sinks.write_json_lines(outcomes, f"{out}/outcomes", order=["pass", "outcome"])
    write_json_list(entries, f"{out}/ticker_map", ["entry_no"])
    return read_json_list(spark, f"{out}/ticker_map", TICKER_MAP_SCHEMA)


def build_modelling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, built from the feeds and read back from its final file."""
    path, tables = job_path(spark, "build_modelling_dataset"), Tables(spark, data_dir)
    rows = panel_from_csv(CreditData(spark, data_dir).curated, f"{path}/curated")
    write_csv(rows, f"{path}/panel", order=KEY)
    rows = read_csv(spark, f"{path}/panel", rows.schema)

    write_json_list(tables.ticker_map, f"{path}/given/ticker_map", ["entry_no"])
    write_json_list(tables.search_results, f"{path}/given/searches", ["search_id"])
    links = fill_ticker_map(spark, f"{path}/given/ticker_map", f"{path}/given/searches", f"{path}/links")

    table = statements.enrich_with_ratios(rows, links, tables.statement_lines)
    write_csv(table, f"{path}/modelling_table", order=KEY)
    table = validate_modelling_table(read_csv(spark, f"{path}/modelling_table", T.StructType(table.schema.fields)))
    sinks.write_json_lines(profile.enrichment_coverage(table), f"{path}/ratio_coverage")
    return table
