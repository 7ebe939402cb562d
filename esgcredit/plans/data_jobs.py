"""Jobs over the raw feeds, the panel, statements and the ticker map.

Every job takes ``(spark, data_dir)`` — the folder holding the input tables —
and returns a DataFrame.  Jobs whose purpose includes writing outputs write
them under the shared checkpoint folder (``jobs/<name>``) and return the
written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.operators import as_of as A
from esgcredit.operators import curation as C
from esgcredit.operators import linking as L
from esgcredit.operators import panel as P
from esgcredit.operators import profile as Q
from esgcredit.operators import restatements as R
from esgcredit.operators import statements as S
from esgcredit.operators.agencies import second_best_ratings as second_best
from esgcredit.operators.esg_score import esg_scores as score_issuer_years
from esgcredit.plans.pipeline import CreditData, validate_modelling_table
from esgcredit.presets import ESG_FEATURES, FEATURE_SETS
from esgcredit.session import job_path
from esgcredit.sources import sinks
from esgcredit.sources.exchange import read_json_list, write_json_list
from esgcredit.sources.feeds import feed_scan_stats
from esgcredit.sources.feeds import feed_scan as scan_feed
from esgcredit.sources.tables import Tables


# ---------------------------------------------------------------------------
# Feeds and curation


def feed_scan(spark: SparkSession, data_dir: str, feed: str = "rating_feed") -> DataFrame:
    """Records of every delivered document of one feed, with their origin."""
    if feed not in ("rating_feed", "esg_feed"):
        raise ValueError(f"unknown feed: {feed}")
    return scan_feed(getattr(Tables(spark, data_dir), feed))


def feed_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: documents delivered, unparsable, parsable but yielding no
    record, and records yielded."""
    t = Tables(spark, data_dir)
    return (feed_scan_stats(t.rating_feed).select(F.lit("rating_feed").alias("feed"), "*")
            .unionByName(feed_scan_stats(t.esg_feed).select(F.lit("esg_feed").alias("feed"), "*")))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolve_aliases(CreditData(spark, data_dir).esg_records)


def harmonize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.harmonize_ratings(CreditData(spark, data_dir).rating_records)


def second_best_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issuer's risk class by its second-best agency, beside that of the latest rating."""
    return second_best(CreditData(spark, data_dir).rating_records)


def esg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ESG score from 0 to 100 for every reporting issuer and year, rated or not."""
    data = CreditData(spark, data_dir).with_stored(job_path(spark, "esg_scores"), "esg_records")
    return score_issuer_years(data.esg_records)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_dates(CreditData(spark, data_dir).rating_records)


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_rating(CreditData(spark, data_dir).rating_records)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating changes per issuer with validity ranges (see
    ``curation.rating_history``)."""
    return C.rating_history(CreditData(spark, data_dir).rating_records)


def label_as_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with the rating valid at its period end next to the
    latest-rating label (see ``as_of.label_as_of_period``).  The panel and
    the rating history both read the rating records, so the records with
    their extracted fields are written once and both read the copy."""
    d = CreditData(spark, data_dir).with_stored(job_path(spark, "label_as_of_period"), "rating_records")
    return A.label_as_of_period(d.panel, C.rating_history(d.rating_records))


def best_esg_record(spark: SparkSession, data_dir: str) -> DataFrame:
    d = CreditData(spark, data_dir)
    return C.best_esg_record(d.esg_records, d.rating_records)


def rated_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    d = CreditData(spark, data_dir)
    return C.rated_semi_join(d.esg_records, d.rating_records)


def esg_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.esg_restatements(CreditData(spark, data_dir).tables.esg_feed)


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coerce_numerics(CreditData(spark, data_dir).esg_records)


def derive_period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.derive_period_year(CreditData(spark, data_dir).esg_records)


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.row_completeness(CreditData(spark, data_dir).esg_records)


def curation_funnel_of(d: CreditData, strict: bool = False) -> DataFrame:
    harmonized = C.harmonized_ratings(d.rating_records)
    esg_keyed = C.esg_with_issuer(d.esg_records)
    return Q.curation_funnel(d.rating_records, d.esg_records, harmonized, esg_keyed,
                             d.curated_unfiltered, strict)


def curate_rated_esg(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every rated ESG record with its issuer's latest rating.

    Writes the curated table sorted by issuer then ``To`` text, the document
    counts of both feeds and the curation funnel.
    """
    path = job_path(spark, "curate_rated_esg")
    d = CreditData(spark, data_dir).with_stored(path, "rating_records", "esg_records")
    curated = C.curated_rows(d.esg_records, d.rating_records, strict=strict)
    sinks.write_parquet(curated, f"{path}/curated",
                        order=["OrganizationNumber", F.coalesce(F.col("To"), F.lit(""))])
    sinks.write_json_lines(feed_document_counts(spark, data_dir), f"{path}/document_counts")
    sinks.write_json_lines(curation_funnel_of(d, strict), f"{path}/curation_funnel")
    return spark.read.parquet(f"{path}/curated")


def curate_rated_esg_per_issuer(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    d = CreditData(spark, data_dir)
    curated = C.curated_per_issuer(d.esg_records, d.rating_records, strict=strict)
    path = job_path(spark, "curate_rated_esg_per_issuer")
    sinks.write_parquet(curated, f"{path}/curated", order=["OrganizationNumber"])
    return spark.read.parquet(f"{path}/curated")


def curation_funnel(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Counts through curation; the records are parsed once for all six."""
    d = CreditData(spark, data_dir).with_stored(job_path(spark, "curation_funnel"), "rating_records", "esg_records")
    return curation_funnel_of(d, strict)


def approx_issuer_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct-issuer counts of the funnel by HyperLogLog++ sketches
    (relative standard deviation ``rsd``), no exact distinct shuffle."""
    d = CreditData(spark, data_dir)
    rated = C.harmonized_ratings(d.rating_records).select("organization_number", F.lit(True).alias("rated"),
                                                          F.lit(False).alias("esg"))
    esg = C.esg_with_issuer(d.esg_records).select("organization_number", F.lit(False).alias("rated"),
                                                  F.lit(True).alias("esg"))
    # Per issuer flags (partially aggregated), then sketches over issuers.
    flags = rated.unionByName(esg).groupBy("organization_number").agg(
        F.max("rated").alias("rated"), F.max("esg").alias("esg"))
    return flags.agg(
        F.approx_count_distinct(F.when(F.col("rated"), F.col("organization_number")), rsd).cast("double").alias("rated_orgs"),
        F.approx_count_distinct(F.when(F.col("rated") & F.col("esg"), F.col("organization_number")), rsd)
        .cast("double").alias("rated_orgs_with_esg"),
        F.approx_count_distinct(F.when(F.col("esg"), F.col("organization_number")), rsd).cast("double").alias("esg_orgs"))


# ---------------------------------------------------------------------------
# Panel


def required_field_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate results of every curated row with a target; failures are
    written to a quarantine table."""
    d = CreditData(spark, data_dir)
    gate = P.required_field_gate(d.curated)
    path = job_path(spark, "required_field_gate")
    sinks.write_parquet(gate.where(~F.col("passed")), f"{path}/quarantine")
    return gate


def reject_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reject_examples(CreditData(spark, data_dir).curated)


def map_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.map_risk_class(C.harmonize_ratings(CreditData(spark, data_dir).rating_records))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.derive_features(CreditData(spark, data_dir).curated)


def dedup_issuer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dedup_fold(CreditData(spark, data_dir).curated)


def annotate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature dictionary: role, description and source per documented
    panel column, with the column's type in the panel."""
    d = CreditData(spark, data_dir)
    annotated = P.annotate_panel(d.panel)
    rows = [(f.name, f.metadata.get("role"), f.metadata.get("description"), f.metadata.get("source"),
             f.dataType.simpleString()) for f in annotated.schema.fields if f.metadata]
    return spark.createDataFrame(rows, "column_name string, role string, description string, source string, "
                                       "data_type string")


def build_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated issuer-year panel.  Writes the panel (sorted, with the
    feature dictionary as column metadata), the quarantine of gate failures
    and the diagnostics: quality funnel, class balance, reject examples."""
    path = job_path(spark, "build_labelled_panel")
    d = CreditData(spark, data_dir).with_stored(path, "curated")
    sinks.write_parquet(P.annotate_panel(d.panel), f"{path}/panel", order=["organization_number", "period_year"])
    gated = P.gated_rows(d.curated)
    sinks.write_parquet(gated.where(~F.col("passed")).drop("passed"), f"{path}/quarantine")
    panel = spark.read.parquet(f"{path}/panel")
    sinks.write_json_lines(Q.quality_funnel(d.curated, gated, d.labelled, panel), f"{path}/quality_funnel")
    sinks.write_json_lines(Q.class_balance(panel), f"{path}/class_balance")
    sinks.write_json_lines(P.reject_examples(d.curated), f"{path}/reject_examples")
    return panel


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts through panel building.  The curated rows feed all four
    counts, so they are written once and the counts read the copy."""
    d = CreditData(spark, data_dir).with_stored(job_path(spark, "quality_funnel"), "curated")
    return Q.quality_funnel(d.curated, P.gated_rows(d.curated), d.labelled, d.panel)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.class_balance(CreditData(spark, data_dir).panel)


def class_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.class_balance_by_year(CreditData(spark, data_dir).panel)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(CreditData(spark, data_dir).labelled)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    doubles = [c for _, c, kind in ESG_FEATURES if c and kind == "measure"] + [
        "debt_to_equity_ratio", "carbon_intensity", "female_board_share"]
    return Q.approx_feature_quantiles(CreditData(spark, data_dir).panel, doubles)


# ---------------------------------------------------------------------------
# Statements and enrichment


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_statement(Tables(spark, data_dir).statement_lines)


def statement_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_items(Tables(spark, data_dir).statement_lines)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.financial_ratios(Tables(spark, data_dir).statement_lines)


def build_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    d = CreditData(spark, data_dir)
    path = job_path(spark, "build_ratio_table")
    sinks.write_parquet(d.ratio_table, f"{path}/ratios", order=["organization_number", "period_year"])
    return spark.read.parquet(f"{path}/ratios")


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table.  Validates it, writes it sorted and writes the
    ratio coverage report."""
    d = CreditData(spark, data_dir)
    path = job_path(spark, "enrich_panel")
    sinks.write_parquet(d.modelling_table, f"{path}/modelling_table", order=["organization_number", "period_year"])
    written = validate_modelling_table(spark.read.parquet(f"{path}/modelling_table"))
    sinks.write_json_lines(Q.enrichment_coverage(written), f"{path}/ratio_coverage")
    return written


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return CreditData(spark, data_dir).modelling_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dataset_profile(modelling_table(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.enrichment_coverage(modelling_table(spark, data_dir))


def ratio_coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ratio_coverage_by_class(modelling_table(spark, data_dir))


def feature_set_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.feature_set_missingness(modelling_table(spark, data_dir))


def feature_set_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.feature_set_compatibility(modelling_table(spark, data_dir))


def feature_views(spark: SparkSession, data_dir: str, feature_set: str = "financial_only") -> DataFrame:
    return Q.feature_views(modelling_table(spark, data_dir), feature_set)


def profile_modelling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report of the modelling table, one JSON document per
    section, written and returned as (section, report) rows.

    The six sections all scan the modelling table, so it is written once
    and every section reads the copy instead of re-running the feeds."""
    path = job_path(spark, "profile_modelling_dataset")
    table = CreditData(spark, data_dir).stored_modelling_table(f"{path}/modelling_table")
    sections = {
        "dataset_profile": Q.dataset_profile(table),
        "class_distribution": Q.class_balance(table),
        "duplicate_keys": Q.duplicate_keys(table),
        "ratio_coverage": Q.enrichment_coverage(table),
        "feature_set_missingness": Q.feature_set_missingness(table),
        "feature_set_compatibility": Q.feature_set_compatibility(table),
    }
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("report"))
             for name, df in sections.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    sinks.write_json_lines(report, f"{path}/report")
    return spark.read.json(f"{path}/report", schema="section string, report string")


# ---------------------------------------------------------------------------
# Linking


def build_ticker_map_template(spark: SparkSession, data_dir: str) -> DataFrame:
    d = CreditData(spark, data_dir)
    path = job_path(spark, "build_ticker_map_template")
    template = L.link_template(d.panel)
    write_json_list(template, f"{path}/ticker_map", [F.col("issuer_name").asc_nulls_first(), "organization_number"])
    return read_json_list(spark, f"{path}/ticker_map", template.schema)


def link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.link_scores(Tables(spark, data_dir).search_results)


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.link_candidates(t.ticker_map, t.listings)


def audit_ticker_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.audit_ticker_links(t.ticker_map, t.search_results, t.listings, t.statement_lines)


def _write_map(spark: SparkSession, job: str, updated: DataFrame) -> DataFrame:
    path = job_path(spark, job)
    write_json_list(updated.drop("outcome"), f"{path}/ticker_map", ["entry_no"])
    counts = L.outcome_counts(updated)
    total = updated.agg(F.count(F.lit(1)).alias("n")).select(F.lit("total").alias("outcome"), "n")
    sinks.write_json_lines(counts.unionByName(total), f"{path}/outcome_counts")
    return updated


def apply_exchange_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    updated = L.apply_exchange_suggestions(t.ticker_map, t.search_results)
    return _write_map(spark, "apply_exchange_suggestions", updated)


def build_ticker_shortlist(spark: SparkSession, data_dir: str, top_k: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    shortlist = L.build_shortlist(t.ticker_map, t.search_results, top_k)
    path = job_path(spark, "build_ticker_shortlist")
    sinks.write_json_lines(shortlist, f"{path}/shortlist",
                           order=[F.desc("has_candidates"), F.desc("best_score"), "entry_no"])
    return shortlist


def apply_ticker_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    updated = L.apply_ticker_shortlist(t.ticker_map, t.search_results)
    return _write_map(spark, "apply_ticker_shortlist", updated)


def linking_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.linking_outcome_summary(t.ticker_map, t.search_results)


def feature_set_names() -> list[str]:
    return list(FEATURE_SETS)

