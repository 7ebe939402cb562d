"""The chained data plan: feeds -> curated rows -> labelled panel -> ratio
table -> modelling table.

``CreditData`` builds each stage lazily from the input tables under one
folder, so Catalyst sees one plan per job and prunes what a job does not
use.  Stages are memoised per instance (plans, not data).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from esgcredit.operators import curation as C
from esgcredit.operators import panel as P
from esgcredit.operators import statements as S
from esgcredit.presets import REQUIRED_COLUMNS
from esgcredit.sources.feeds import feed_records
from esgcredit.sources.tables import Tables


class CreditData:
    """Stages of the plan over the tables in ``data_dir``.

    ``stored`` maps stage names (``rating_records``, ``esg_records``,
    ``curated``) to frames already written and read back; later stages then
    start from those instead of the input tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self._stored = stored or {}

    def _stage(self, name: str, build) -> DataFrame:
        given = self._stored.get(name)
        return build() if given is None else given

    def with_stored(self, path: str, *names: str) -> CreditData:
        """The same plan with the named stages computed once and written
        under ``path``.

        For jobs whose branches each read a stage (counts at several steps,
        several outputs): every branch then scans the written copy instead of
        parsing the JSON documents and extracting their fields again.  Stored
        records keep the parsed value and the extracted fields, not the
        record text.
        """
        extract = {"rating_records": C.rating_fields, "esg_records": C.esg_fields}
        stored = dict(self._stored)
        for name in names:
            df = getattr(self, name)
            if name in extract:
                df = extract[name](df)
            df.write.mode("overwrite").parquet(f"{path}/{name}")
            stored[name] = self.spark.read.parquet(f"{path}/{name}")
        return CreditData(self.spark, self.data_dir, stored)

    # -- feeds ------------------------------------------------------------
    @cached_property
    def rating_records(self) -> DataFrame:
        return self._stage("rating_records", lambda: feed_records(self.tables.rating_feed, texts=False))

    @cached_property
    def esg_records(self) -> DataFrame:
        return self._stage("esg_records", lambda: feed_records(self.tables.esg_feed, texts=False))

    # -- curation ---------------------------------------------------------
    @cached_property
    def curated(self) -> DataFrame:
        """Lenient curated rows with their arrival columns."""
        return self._stage("curated", lambda: C.curated_rows(self.esg_records, self.rating_records,
                                                             strict=False, keep_arrival=True))

    @cached_property
    def curated_unfiltered(self) -> DataFrame:
        return C.curated_rows(self.esg_records, self.rating_records, keep_arrival=True, apply_filter=False)

    # -- panel ------------------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        return P.labelled_rows(self.curated)

    @cached_property
    def panel(self) -> DataFrame:
        return P.dedup_issuer_year(self.labelled).select(*P.PANEL_COLUMNS)

    # -- enrichment -------------------------------------------------------
    @cached_property
    def ratio_table(self) -> DataFrame:
        return S.build_ratio_table(self.panel, self.tables.ticker_map, self.tables.statement_lines)

    @cached_property
    def modelling_table(self) -> DataFrame:
        return S.enrich_with_ratios(self.panel, self.tables.ticker_map, self.tables.statement_lines)

    def stored_modelling_table(self, path: str) -> DataFrame:
        """Validate and write the modelling table once, then read it back.

        Jobs that scan the table many times (splits, fits, grids) start
        from the written copy instead of re-running the feed pipeline; the
        copy also cuts the lineage, so a lost executor never recomputes it.
        """
        table = self.modelling_table
        missing = [c for c in REQUIRED_COLUMNS if c not in table.columns]
        if missing:
            raise ValueError(f"modelling table lacks required columns: {missing}")
        table.write.mode("overwrite").parquet(path)
        return validate_modelling_table(self.spark.read.parquet(path))


def validate_modelling_table(table: DataFrame) -> DataFrame:
    """Fail fast on a table without rows or without the key columns."""
    missing = [c for c in REQUIRED_COLUMNS if c not in table.columns]
    if missing:
        raise ValueError(f"modelling table lacks required columns: {missing}")
    if table.isEmpty():
        raise ValueError("modelling table has no rows")
    return table
