"""Files that people and other programs read: CSV tables and JSON lists.

CSV loses the difference between null and empty text, and readers guess types.
Here every value is written as text in quotes, null as ``\\N``, and a text that
itself starts with a backslash gets one more, so a table comes back exactly.

A JSON list is written as ordered part files whose concatenation is one valid
list with one element a line; a small table gives a single part.  Lists are read
in splits however they are laid out: on one line, one element a line or indented.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from esgcredit.operators.ranking import with_global_position

NULL = "\\N"
CSV_FORMAT = {"header": "true", "escape": '"', "quote": '"', "nullValue": NULL, "emptyValue": ""}
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: A run of text up to and including the next brace outside strings.
PIECE = r'(?:"(?:[^"\\]++|\\.)*+"|[^"{}]++)*+[{}]?+'


def write_csv(df: DataFrame, path: str, order: Sequence[str | Column] = (), rows_per_file: int = 1_000_000) -> str:
    """Write a table of atomic columns as CSV with a header, without changing any value."""
    texts = [F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string").alias(f.name) for f in df.schema]
    out = (df.orderBy(*order) if order else df).select(*texts)
    out.write.options(**CSV_FORMAT, quoteAll="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      maxRecordsPerFile=rows_per_file).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote, with the columns and types of ``schema``.

    Texts may hold line breaks, so a file is read by one task; ``rows_per_file``
    bounds its size.  A file without one of the columns is an error.
    """
    rows = spark.read.options(**CSV_FORMAT, multiLine="true", enforceSchema="false", maxCharsPerColumn="-1", mode="FAILFAST").schema(
        T.StructType([T.StructField(f.name, T.StringType()) for f in schema])).csv(path)
    typed = [F.when(F.col(f.name).startswith("\\"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
    return rows.select(*typed)


def write_json_list(df: DataFrame, path: str, order: Sequence[str | Column]) -> str:
    """Write one JSON list of the rows in ``order``; its parts in name order are the list."""
    placed = with_global_position(df, [F.col(o) if isinstance(o, str) else o for o in order], "_ord")
    element = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", **TIMESTAMPS})
    last = F.coalesce(F.expr("max(_ord)"), F.lit(-1))
    ends = placed.agg(last.alias("_last"))
    lines = placed.join(F.broadcast(ends), F.col("_ord") <= F.col("_last")).select("_ord", F.concat(  # one row
        F.when(F.col("_ord") == 0, "[").otherwise(""), element, F.when(F.col("_ord") == F.col("_last"), "]").otherwise(",")).alias("value"))
    empty = ends.where("_last < 0").select(F.lit(0).cast("long").alias("_ord"), F.lit("[]").alias("value"))
    lines.union(empty).orderBy("_ord").select("value").write.text(path)
    return path


def read_json_list(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Objects of the JSON lists at ``path``; other elements are left out.

    Strings hold no raw line breaks, so each line's braces can be counted on its
    own.  Running sums, first over the file's splits and then inside each, give
    the depth at every brace; an element reaches from depth 0 back to depth 0.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.posexplode(F.regexp_extract_all("value", F.lit(PIECE), F.lit(0))).alias("piece", "text"))
    step = F.when(F.endswith("text", F.lit("{")), 1).when(F.endswith("text", F.lit("}")), -1).otherwise(0)
    pieces = lines.where("text <> ''").withColumn("step", step)

    def running(rows: DataFrame, value: str, name: str) -> DataFrame:
        before = rows.groupBy("file", "block").agg(F.sum(value).alias("_sum"))
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
        before = before.select("file", "block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
        inside = Window.partitionBy("file", "block").orderBy("line", "piece").rowsBetween(Window.unboundedPreceding, 0)
        return rows.join(before, ["file", "block"]).withColumn(name, F.sum(value).over(inside) + F.col("_before")).drop("_before")

    deep = running(pieces, "step", "depth")
    deep = deep.withColumn("opens", ((F.col("step") == 1) & (F.col("depth") == 1)).cast("int"))
    held = running(deep, "opens", "element").where((F.col("depth") > 0) | (F.col("step") == -1))
    text = F.when(F.col("opens") == 1, "{").otherwise(F.col("text"))
    whole = held.groupBy("file", "element").agg(F.array_sort(F.collect_list(F.struct("block", "line", "piece", text.alias("text")))).alias("p"))
    return whole.select(F.from_json(F.array_join("p.text", ""), schema, {"mode": "FAILFAST", **TIMESTAMPS}).alias("r")).select("r.*")
