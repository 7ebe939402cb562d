"""Quality rules for texts, tried in the order that rejects most for the least time.

Everything runs as SQL expressions.  A word is a run of characters other than space and 0x09-0x0D.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm.secret_scan import _let as let
from esgcredit.llm.store import stored, table

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Documents that the order of the rules is measured on, on average at most, and how often each is judged.
SAMPLE, REPEATS = 2000, 5


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def character_count(text: Column, members: str) -> Column:
    """How many characters of a text are in a regular expression's class ``members``."""
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(found: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window sort
    theirs; the windows' places in order then tell how many words they cover.
    """
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda k: F.xxhash64(*[F.get(h, k + j) for j in range(WINDOW)])))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, place: F.struct(key.alias("key"), place.alias("place"))))
        twice = let(placed, lambda p: F.filter(p, lambda one, k: (one["key"] == F.get(p, k + 1)["key"]) | (
            (k > 0) & (one["key"] == F.get(p, F.greatest(k - 1, F.lit(0)))["key"]))))
        places = F.sort_array(F.transform(twice, lambda one: one["place"]))
        state = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, state, lambda s, place: F.struct(
            place.alias("last"), (s["total"] + F.least(F.lit(WINDOW), place - s["last"])).alias("total")), lambda s: s["total"])

    repeated = let(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))
    return F.when(F.size(found) > WINDOW, repeated).otherwise(0)


def standard_rules(text: Column, blanks: Column | None = None, symbols: Column | None = None,
                   repeated_lines: Column | None = None) -> dict[str, Column]:
    """Conditions that mark a text as unfit: too many symbols, capitals, digits, repeated lines, bullet
    points or cut-off lines, hardly any letters, or odd words.

    A caller that has the numbers of blanks, symbols or repeated lines passes them, so that they aren't counted again.
    """
    size = F.length(text)
    lines = F.greatest(F.size(F.split(text, "\n")), F.lit(1))
    blanks = character_count(text, BLANKS) if blanks is None else blanks
    symbols = character_count(text, SYMBOLS) if symbols is None else symbols
    repeated_lines = duplicate_lines(text) if repeated_lines is None else repeated_lines
    return {
        "symbols": symbols > 0.02 * size,
        "capitals": character_count(text, "A-Z") > 0.25 * size,
        "digits": character_count(text, "0-9") > 0.25 * size,
        "repeated_lines": repeated_lines > 0.4 * lines,
        "unbroken": size > 40 * (1 + blanks),
        "bullets": (lines > 1) & (F.regexp_count(text, F.lit(r"(?m)^[\x20\t]*[-*\u2022]")) > 0.9 * lines),
        "cut_lines": F.regexp_count(text, F.lit(r"(?m)(\.\.\.|\u2026)[\x20\t]*$")) > 0.3 * lines,
        "few_letters": character_count(text, r"\p{L}\p{M}") < 0.4 * (size - blanks),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample: int = SAMPLE, prepare=lambda few: few) -> list[str]:
    """Names of the rules by rejected documents per second, highest first, as measured on a sample.

    Each rule judges the sampled documents many times in one job, and the time of a job
    that only reads them as often is taken off, so start-up doesn't count.  ``prepare``
    adds the columns that the rules need.  The order never changes which texts pass.
    """
    parts = 1 << 20
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(parts)) < round(share * parts))
    few = stored(prepare(chosen), "sample")
    often = few.withColumn("__time", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def measure(rule: Column) -> tuple[int, float]:
        seconds = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            rejected = often.agg(F.count_if(rule)).first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, reading = measure(F.length("text") < 0)
    value = {}
    for name, rule in rules.items():
        rejected, seconds = measure(rule)
        # A thousandth of a second stands for differences that are too small to measure; half a
        # document lets cheap rules go first among those that reject nothing.
        value[name] = (rejected / REPEATS + 0.5) / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda name: -value[name])


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """Whether no rule rejects a text; later rules aren't evaluated once one does."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def count_features(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to documents with a ``text`` that isn't null."""
    text = F.col("text")
    of_words = let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        repeated_words(found).cast("long").alias("n_repeat_words")))
    return docs.select("*", of_words.alias("of_words"), character_count(text, SYMBOLS).cast("long").alias("n_symbols"),
                       duplicate_lines(text).cast("long").alias("n_dup_lines")).select("*", "of_words.*").drop("of_words")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that the basic rules use, and the verdict of all rules, for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    rules = standard_rules(text, F.length(text) - F.col("word_chars"), F.col("n_symbols"), F.col("n_dup_lines"))
    order = order_rules(docs, rules, prepare=count_features)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return count_features(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, False).otherwise(passes(rules, order)).alias("kept"))
