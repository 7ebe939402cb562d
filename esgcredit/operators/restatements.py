"""ESG figures that later deliveries changed or withdrew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from esgcredit.functions import jsontext as J
from esgcredit.functions.numeric import parse_flag, parse_number
from esgcredit.operators import curation as C
from esgcredit.presets import ESG_FEATURES, ESG_PERIOD_DATE_KEYS
from esgcredit.sources.feeds import ARRIVAL_ORDER, feed_records


def esg_restatements(esg_feed: DataFrame) -> DataFrame:
    """Figures of an issuer-year whose newest version differs from the first one given.

    The versions of an issuer-year are its records in arrival order; rows that
    were delivered twice count once.  ``first_value`` is the earliest figure and
    ``last_value`` the one in the newest version, null if that lacks it.  First and
    last are minima and maxima over arrival order, so an issuer with very many
    records is reduced before it is shuffled.
    """
    records = C.esg_with_issuer(feed_records(esg_feed.dropDuplicates(), texts=False))
    typed = {key: (parse_number if kind == "measure" else parse_flag)(J.text_col(key)).cast("double").alias(f"v{i}")
             for i, (key, _, kind) in enumerate(ESG_FEATURES)}
    versions = records.select("organization_number", C.period_year([J.text_col(k) for k in ESG_PERIOD_DATE_KEYS]).alias("period_year"),
                              F.struct(*ARRIVAL_ORDER).alias("arrival"), *typed.values()).where("period_year is not null")
    values = [f"v{i}" for i in range(len(typed))]
    ends = versions.groupBy("organization_number", "period_year").agg(
        F.count("*").alias("versions"), F.max(F.struct("arrival", *values)).alias("last"),
        *[F.min(F.when(F.col(v).isNotNull(), F.struct("arrival", v))).alias(v) for v in values])
    figures = ends.select("organization_number", "period_year", "versions", F.inline(F.array(*[
        F.struct(F.lit(key).alias("feature"), F.col(f"{v}.{v}").alias("first_value"), F.col(f"last.{v}").alias("last_value"))
        for key, v in zip(typed, values)])))
    first, last = F.col("first_value"), F.col("last_value")
    return figures.where(first.isNotNull() & (last.isNull() | (last != first))).select(
        "organization_number", "period_year", "feature", "versions", "first_value", "last_value",
        F.when(first != 0, (last - first) / F.abs(first)).alias("relative_change"))
