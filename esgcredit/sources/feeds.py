"""Unwrapping of delivered JSON documents into feed records.

A delivered document is one JSON text.  A list yields its object elements; an
object yields the object elements of its first envelope list (``Data``,
``data``, ``Items``, ``items``, ``Results``, ``results``, in that order, even
an empty one) or, without such a list, itself.  Anything else, including text
that is not JSON, yields nothing.

Each record keeps where it came from: ``file_name``, ``pos`` (position of the
document in its file), ``item`` (index among the records of the document)
and ``received_at``.  Arrival order is ``(received_at, file_name, pos, item)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Envelope keys in priority order (case-sensitive).
ENVELOPE_KEYS = ("Data", "data", "Items", "items", "Results", "results")

# A variant holds 128 MiB; no JSON text below this size can need that much.
LARGE_BYTES = 16 * 2**20

ARRIVAL_ORDER = ("received_at", "file_name", "pos", "item")


def _is_object(v: Column) -> Column:
    # Cheaper than naming the types of all its fields, as schema_of_variant does.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _elements(body: Column, kind: str) -> Column:
    """Elements of a list document or of an object's first envelope list, read one
    by one as ``kind``; null without such a list.  Keys are asked for one at a
    time, so a string that holds a list's text never passes for a list."""
    envelope = [F.from_json(body, f"struct<`{k}` array<{kind}>>")[k] for k in ENVELOPE_KEYS]
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, f"array<{kind}>")).otherwise(F.coalesce(*envelope))


def _elements_of_large(body: Column) -> Column:
    """Objects in a document that is too large for one variant, each parsed on its
    own; null if the text isn't JSON.  A single record of that size raises an
    error rather than getting lost."""
    is_json = F.ltrim(body).startswith("{") & F.json_object_keys(body).isNotNull()
    listed = F.coalesce(_elements(body, "variant"), F.when(is_json, F.array(F.parse_json(body))))
    return F.filter(listed, _is_object)


def parse_documents(feed: DataFrame) -> DataFrame:
    """Parse each document once and list the records it yields.

    Set ``spark.sql.variant.allowDuplicateKeys`` (``build_session`` does), so that a
    repeated key keeps its last value instead of making a document unreadable.

    Adds ``doc`` (variant; null if not JSON or too large for one), ``records``
    (array of variant objects), ``unparsable`` (not JSON) and
    ``body_is_record`` (the document itself is the one record).
    """
    # Only a list has the first form, and only an object one of the others.
    listed = F.coalesce(F.try_variant_get(F.col("doc"), "$", "array<variant>"),
                        *[F.try_variant_get(F.col("doc"), f"$['{k}']", "array<variant>") for k in ENVELOPE_KEYS])
    records = (F.when(F.col("_listed").isNotNull(), F.filter("_listed", _is_object))
               .when(F.col("body_is_record"), F.array("doc"))
               .otherwise(F.array().cast("array<variant>")))
    large = F.when(F.col("doc").isNull() & (F.octet_length("body") > LARGE_BYTES), _elements_of_large(F.col("body")))
    return (feed.withColumn("doc", F.try_parse_json(F.col("body")))
            .withColumn("_listed", listed)
            .withColumn("body_is_record", F.col("_listed").isNull() & _is_object(F.col("doc")))
            .withColumn("_large", large)
            .withColumn("unparsable", F.col("doc").isNull() & F.col("_large").isNull())
            .withColumn("records", F.coalesce("_large", records))
            .drop("_large", "_listed"))


def feed_records(feed: DataFrame, texts: bool = True) -> DataFrame:
    """One row per record: file_name, pos, item, received_at, rec (variant) and,
    with ``texts``, record (JSON text with its keys in delivered order; the
    document verbatim when it is the record)."""
    parsed = parse_documents(feed)
    records = F.transform("records", lambda v: F.struct(v.alias("rec")))
    if texts:
        # Variants sort their keys, so the text of a listed record is read from the document again.
        listed = F.zip_with(_elements(F.col("body"), "variant"), _elements(F.col("body"), "string"),
                            lambda v, t: F.struct(v.alias("v"), t.alias("t")))
        listed = F.transform(F.filter(listed, lambda e: _is_object(e["v"])), lambda e: F.struct(e["v"].alias("rec"), e["t"].alias("record")))
        records = F.when(F.col("body_is_record"), F.array(F.struct(F.col("doc").alias("rec"), F.col("body").alias("record")))).when(
            F.size("records") > 0, listed)
    # The outer form keeps Spark from inferring a "has records" filter and
    # pushing the whole parse below the input's repartition (it would then
    # run twice, the first time in the scan's few tasks).
    exploded = parsed.select("file_name", "pos", "received_at", F.posexplode_outer(records).alias("item", "r")).where(F.col("item").isNotNull())
    return exploded.select("file_name", "pos", F.col("item").cast("int").alias("item"), "received_at", "r.*")


def feed_scan(feed: DataFrame) -> DataFrame:
    """Contract view of the records: file_name, pos, item, received_at, record."""
    return feed_records(feed).select("file_name", "pos", "item", "received_at", "record")


def feed_scan_stats(feed: DataFrame) -> DataFrame:
    """One row of document counts: all, unparsable, parsable but yielding no
    record, and records yielded."""
    return document_counts(parse_documents(feed).select("unparsable", F.size("records").alias("n_records")))


def document_counts(parsed: DataFrame) -> DataFrame:
    """The same row from documents parsed earlier: ``unparsable`` and ``n_records`` of each."""
    return parsed.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("unparsable").alias("unparsable"),
        F.count_if(~F.col("unparsable") & (F.col("n_records") == 0)).alias("no_record"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("records"),
    )
