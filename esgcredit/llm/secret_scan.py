"""Secrets in texts: fixed patterns, and strings that look random to a Markov model.

Everything runs as SQL expressions.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm.store import table

#: For each kind: a quick test that every match passes, the pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
               r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16}", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    "hex": (r"[0-9a-f]{24}", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
#: Strings that the model judges.
CANDIDATE = (r"[A-Za-z0-9+/_=-]{20}", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20)
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Documents that the model learns from, on average at most.
SAMPLE = 20_000
#: Least log-likelihood ratio, per character pair and in all, of a random string.
PER_PAIR, IN_ALL = 0.5, 15.0

#: Weight of how common the followers are, in observed pairs.
PRIOR = 5.0
#: Share of the general chances, however many pairs were observed, in random and in ordinary strings.
GENERAL = {True: 0.5, False: 0.2}
#: Characters that ordinary strings treat alike, and how often one kind follows another there.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_=-")
FOLLOWS = ((0.85, 0.03, 0.02, 0.10), (0.50, 0.37, 0.03, 0.10), (0.05, 0.03, 0.80, 0.12), (0.40, 0.15, 0.25, 0.20))

#: Outputs that are gathered together.
BLOCK = 512

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_MATCHES = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
_PARTS = "array<struct<start:int,end:int,match:int,skip:int>>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _gather(items: Column, start: Column, step, kind: str) -> Column:
    """Go through an array with ``step(at, item)``, which returns ``at`` and an array ``out``; gives
    the last ``at`` and all outputs in ``out``.

    Appending copies what is there, so outputs are gathered by the block first.
    """
    def append(done: Column, item: Column) -> Column:
        return _let(step(done["at"], item), lambda new: F.struct(
            new["at"].alias("at"), F.when(F.size(new["out"]) > 0, F.concat(done["out"], new["out"])).otherwise(done["out"]).alias("out")))

    def block(done: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(items, first, F.lit(BLOCK)), F.struct(done["at"].alias("at"), F.array().cast(kind).alias("out")), append)
        return _let(inner, lambda new: F.struct(new["at"].alias("at"), F.when(F.size(new["out"]) > 0, F.array_append(done["out"], new["out"])).otherwise(
            done["out"]).alias("out")))

    nothing = F.struct(start.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), nothing, block,
                       lambda done: F.struct(done["at"].alias("at"), F.flatten(done["out"]).alias("out")))


def _matches(text: Column, kind: str, rank: int, rule: tuple[str, str, int, int]) -> Column:
    """Leftmost non-overlapping matches that are long enough, with their texts.

    Spark returns matches without their places; these follow from the lengths of
    the parts between them.
    """
    gate, pattern, group, least = rule

    def step(at: Column, part: Column) -> Column:
        start = at + F.length(part["between"])
        end = start + F.length(part["found"])
        match = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["measured"]) >= least, F.array(match)).otherwise(F.array().cast(_MATCHES)).alias("out"))

    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("measured"),
                         F.split(text, pattern, -1).alias("between"))
    # The last part is what follows the last match.
    return F.when(text.rlike(gate), _let(parts, lambda p: _gather(F.slice(p, 1, F.size(p) - 1), F.lit(0), step, _MATCHES)["out"])).otherwise(
        F.array().cast(_MATCHES))


def _codes(value: Column) -> Column:
    """Place of each character in ``ALPHABET``."""
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _pairs(codes: Column) -> Column:
    """Places in the pair table for neighbouring characters."""
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * len(ALPHABET) + b)


def _ordinary(one: int, other: int) -> float:
    """General chance that a character follows another in ordinary strings; signs are repeated, as in rulers."""
    kind, follower = (next(k for k, members in enumerate(KINDS) if ALPHABET[place] in members) for place in (one, other))
    if kind == follower == len(KINDS) - 1:
        return FOLLOWS[kind][follower] * float(one == other)
    return FOLLOWS[kind][follower] / len(KINDS[follower])


def learn_random_strings(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary ones.

    Labelled strings come from a sample of the documents: values that a fixed
    pattern marks as keys are random, all other strings of six or more characters
    are ordinary, with their digits and slashes.  Where a character has few
    followers, its chances lean on how common the followers are.

    No sample shows every kind of string, so both sides keep a share of general
    chances: any character follows any other in random strings, while ordinary
    ones go on with the same kind of character, and numbers in them have any digits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = min(1.0, sample / max(1, docs.count()))
    # A hash chooses the texts, so the sample doesn't depend on how they are partitioned.
    docs = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < F.ceil(F.lit(share * 2**20)))
    keys = [F.when(F.col("text").rlike(gate), F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)),
                                                       lambda s: F.length(s) >= 16)).otherwise(F.array().cast("array<string>"))
            for gate, pattern, group, _ in PATTERNS.values()]
    gate, assigned, *_ = PATTERNS["assign"]
    rest = F.when(F.col("text").rlike(gate), F.regexp_replace("text", assigned, " ")).otherwise(F.col("text"))
    words = F.filter(F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0)),
                     lambda s: ~s.rlike(f"{PATTERNS['access'][0]}|{PATTERNS['hex'][0]}"))
    strings = docs.select(F.explode(F.array(F.struct(F.lit(True).alias("random"), F.concat(*keys).alias("values")),
                                            F.struct(F.lit(False).alias("random"), words.alias("values"))))).select("col.random", F.explode("col.values").alias("value"))
    counts = strings.select("random", F.explode(_let(_codes(F.col("value")), _pairs)).alias("pair")).groupBy("random", "pair").count()
    size = len(ALPHABET)
    seen = {True: [0] * size**2, False: [0] * size**2}
    for random, pair, count in counts.where(F.col("pair") >= 0).collect():  # at most two rows for each pair of characters
        seen[random][pair] = count

    def chances(random: bool) -> list[float]:
        pairs = seen[random]
        after = [sum(pairs[k:k + size]) for k in range(0, size**2, size)]
        common = [(sum(pairs[k::size]) + 0.1) / (sum(after) + 0.1 * size) for k in range(size)]
        learned = [(pairs[k] + PRIOR * common[k % size]) / (after[k // size] + PRIOR) for k in range(size**2)]
        return [(1 - GENERAL[random]) * learned[k] + GENERAL[random] * (1 / size if random else _ordinary(*divmod(k, size))) for k in range(size**2)]

    return [round(math.log(a / b), 4) for a, b in zip(chances(True), chances(False))]


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """Array of ``start, rank, end, kind`` by start, for all secrets of a text.

    Matches of the fixed patterns always stay.  What they leave of other strings
    is added as kind ``random`` where it is long enough and the model finds it random.
    """
    text = F.coalesce(text, F.lit(""))
    fixed = F.concat(*[_matches(text, kind, rank, rule) for rank, (kind, rule) in enumerate(PATTERNS.items())])
    span = lambda m: F.struct(m["start"].alias("start"), m["rank"].alias("rank"), m["end"].alias("end"), m["kind"].alias("kind"))
    model = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    other = len(PATTERNS)

    def free_part(at: Column, end: Column) -> Column:
        """What lies between the last fixed match and ``end`` in the string at hand, if it is long enough."""
        part = F.struct(at["free"].alias("start"), end.alias("end"), at["match"].alias("match"), (at["free"] - at["start"]).alias("skip"))
        return F.when(end - at["free"] >= CANDIDATE[3], F.array(part)).otherwise(F.array().cast(_PARTS))

    def step(at: Column, match: Column) -> Column:
        """Go through fixed matches and other strings in order of their start."""
        is_other, taken = match["rank"] == other, F.greatest(at["taken"], match["end"])
        new = F.struct(match["start"].alias("start"), match["end"].alias("end"), F.greatest(match["start"], at["taken"]).alias("free"),
                       at["taken"].alias("taken"), (at["match"] + 1).alias("match"))
        cut = F.struct(at["start"].alias("start"), at["end"].alias("end"), F.greatest(at["free"], match["end"]).alias("free"), taken.alias("taken"),
                       at["match"].alias("match"))
        return F.struct(F.when(is_other, new).otherwise(cut).alias("at"),
                        free_part(at, F.when(is_other, at["end"]).otherwise(F.least(at["end"], match["start"]))).alias("out"))

    def add(found: Column) -> Column:
        def is_random(part: Column) -> Column:
            value = F.get(found["more"], part["match"])["value"]
            pairs = _let(_codes(F.substring(value, part["skip"] + 1, part["end"] - part["start"])), _pairs)
            score = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(model, pair))
            return score >= F.greatest(F.lit(IN_ALL), PER_PAIR * (part["end"] - part["start"] - 1))

        matches = F.sort_array(F.concat(F.transform(found["fixed"], span), F.transform(found["more"], span)))
        nothing = F.struct(*[F.lit(v).alias(c) for c, v in (("start", 0), ("end", 0), ("free", 0), ("taken", 0), ("match", -1))])
        free = _let(_gather(matches, nothing, step, _PARTS), lambda done: F.concat(done["out"], free_part(done["at"], done["at"]["end"])))
        random = F.transform(F.filter(free, is_random), lambda p: F.struct(p["start"].alias("start"), F.lit(other).alias("rank"), p["end"].alias("end"),
                                                                           F.lit("random").alias("kind")))
        return F.sort_array(F.concat(F.transform(found["fixed"], span), random))

    found = F.struct(fixed.alias("fixed"), _matches(text, "random", other, CANDIDATE).alias("more"))
    return F.when(text.rlike("|".join(gate for gate, *_ in [*PATTERNS.values(), CANDIDATE])), _let(found, add)).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, text_col: str = "text", ratios: list[float] | None = None) -> DataFrame:
    """Add ``secrets``, the spans of all secrets in each text; null and empty texts have none.

    ``ratios`` come from ``learn_random_strings`` and are learned from ``docs`` if not given.
    """
    return docs.withColumn("secrets", secret_spans(F.col(text_col), ratios or learn_random_strings(docs, text_col)))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of every secret and set ``n_chars`` anew for changed texts; all rows and columns stay."""
    ratios = learn_random_strings(docs)

    def cut(found: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            kept = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            part = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mask))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), part.alias("out"))
        return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))

    text = _let(secret_spans(F.col("text"), ratios), lambda found: F.when(F.size(found) > 0, cut(found)).otherwise(F.col("text")))
    masked = docs.select("*", text.alias("__text"))
    new = {"text": F.col("__text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("__text") != F.col("text"), F.length("__text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each fixed kind, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(write(fixed).cast("binary"), 256).alias("base_sha256"), write(F.col("secrets")).alias("spans"))
