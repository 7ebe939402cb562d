"""Point-in-time labels: the rating that was valid at each reporting period end.

The panel labels every issuer-year with the issuer's latest rating, so a
2015 report of an issuer downgraded in 2022 carries the 2022 class.  This
operator attaches, next to that label, the rating in force when the period
closed, taken from the per-issuer rating history.

It is an as-of join done as one sorted window per issuer: panel rows and
rating changes are unioned on a common time axis and each panel row takes the
last rating change before it.  No pairs of panel rows and rating changes are
formed.  Both inputs are already reduced per issuer (one panel row per
reporting year, one history row per change of rating step), so an issuer's
window holds at most its years plus its rating changes, however many raw
records a heavily rated issuer has in the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.functions.dates import parse_order_date
from esgcredit.functions.numeric import parse_whole
from esgcredit.operators.panel import risk_class
from esgcredit.presets import RISK_CLASS_BY_STEP

AS_OF_COLUMNS = (
    "organization_number", "period_year", "period_to", "period_end", "rating_normalized", "risk_class_3",
    "as_of_valid_from", "as_of_rating_normalized", "as_of_rating_symbol", "as_of_rating_agency",
    "as_of_risk_class_3", "label_differs",
)


def period_end(period_to, period_year):
    """Last day of the reporting period: the ``To`` date when it parses,
    else 31 December of the reporting year."""
    parsed = F.to_date(parse_order_date(period_to))
    return F.coalesce(parsed, F.make_date(period_year, F.lit(12), F.lit(31)))


def label_as_of_period(panel: DataFrame, history: DataFrame,
                       buckets: dict[int, str] = RISK_CLASS_BY_STEP) -> DataFrame:
    """One row per panel row with the rating valid at its period end.

    A rating change counts when its ``valid_from`` falls on or before the
    period's last day (any time of that day).  Panel rows whose issuer had
    no dated rating by then get null as-of columns.  ``label_differs`` is
    true when both labels exist and differ.  ``buckets`` maps whole steps
    to classes as in the panel.
    """
    end = period_end(F.col("period_to"), F.col("period_year"))
    panel_side = panel.select(
        "organization_number", "period_year", "period_to", end.alias("period_end"),
        "rating_normalized", "risk_class_3",
        # First instant after the period's last day; changes before it apply.
        F.to_timestamp_ntz(F.date_add(end, 1)).alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(_change_type(history)).alias("_change"))
    types = {f.name: f.dataType for f in panel_side.schema.fields}
    history_side = history.select(
        "organization_number",
        *[F.lit(None).cast(types[c]).alias(c)
          for c in ("period_year", "period_to", "period_end", "rating_normalized", "risk_class_3")],
        F.col("valid_from").alias("_t"),
        F.lit(1).alias("_side"),
        _change().alias("_change"))
    # At equal times the panel row sorts first: a change at the cutoff
    # instant belongs to the next day.
    upto = (Window.partitionBy("organization_number").orderBy("_t", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (panel_side.unionByName(history_side)
              .withColumn("_c", F.last("_change", ignorenulls=True).over(upto))
              .where(F.col("_side") == 0))
    as_of_class = risk_class(parse_whole(F.col("_c.rating_normalized")), buckets)
    return joined.select(
        "organization_number", "period_year", "period_to", "period_end", "rating_normalized", "risk_class_3",
        F.col("_c.valid_from").alias("as_of_valid_from"),
        F.col("_c.rating_normalized").alias("as_of_rating_normalized"),
        F.col("_c.rating_symbol").alias("as_of_rating_symbol"),
        F.col("_c.rating_agency").alias("as_of_rating_agency"),
        as_of_class.alias("as_of_risk_class_3"),
        F.coalesce(as_of_class != F.col("risk_class_3"), F.lit(False)).alias("label_differs"))


def _change():
    return F.struct("valid_from", "rating_normalized", "rating_symbol", "rating_agency")


def _change_type(history: DataFrame):
    return history.select(_change().alias("c")).schema["c"].dataType
