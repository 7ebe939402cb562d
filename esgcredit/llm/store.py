"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from esgcredit.session import shared_path


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that ``stored`` writes in this block when it ends.

    Paths taken out of the yielded list stay.
    """
    paths: list[str] = []
    before = _made.set(paths)
    try:
        yield paths
    finally:
        _made.reset(before)
        for path in paths:
            location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written copy.

    Later stages read the files, so lost executors cost no recomputation, and
    two calls never share a folder.
    """
    spark = df.sparkSession
    path = shared_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
