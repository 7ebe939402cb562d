"""Reading fields of parsed JSON records (Spark ``VARIANT``) as text.

Feed records spell the same field several ways and mix JSON types, so each
field is read as a variant and then judged by its JSON form:

* *text* of a value: strings verbatim, numbers as JSON number text, booleans
  ``true``/``false``, arrays and objects as JSON, JSON null as SQL null.
  Variant decimals drop trailing zeros, so a float that reads as a whole
  number gets its ``.0`` back (``3.0`` stays ``'3.0'``, ``3`` stays ``'3'``).
* *truthy*: not null, false, numeric zero, ``""``, ``[]`` or ``{}``.

Key lookups are case-sensitive, which keeps ``Name`` and ``name`` apart.

``with_fields`` extracts every needed key once into a text column
``_t_<key>`` and a truthiness column ``_b_<key>``; the combinators below then
only reference those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from esgcredit.functions.text import strip


# Text of the value ``_v_<key>`` of JSON type ``_k_<key>`` and JSON form ``_j_<key>``.  A string
# without escapes is its JSON form without the quotes.  Whole numbers of more than 18 digits are
# integers beyond 64 bits, which variants also keep as decimals.
_TEXT = r"""CASE WHEN _k_{0} = 'STRING' THEN if(instr(_j_{0}, '\\') = 0, substring(_j_{0}, 2, length(_j_{0}) - 2), try_variant_get(_v_{0}, '$', 'string'))
    WHEN _k_{0} = 'VOID' THEN NULL
    WHEN _k_{0} LIKE 'DECIMAL%' AND instr(_j_{0}, '.') = 0 AND length(ltrim('-', _j_{0})) <= 18 THEN concat(_j_{0}, '.0')
    ELSE _j_{0} END AS _t_{0}"""
_TRUTHY = "coalesce(if(_k_{0} = 'STRING', _t_{0} <> '', try_cast(_t_{0} AS double) <> 0), false) AS _b_{0}"


def _slot(key: str) -> str:
    """Column-name form of a key that stays unique under case-insensitive
    resolution ('Name' and 'name' must not collide)."""
    return "".join(f"_{ch.lower()}" if ch.isupper() else ch for ch in key)


def text_col(key: str) -> Column:
    return F.col(f"_t_{_slot(key)}")


def truthy_col(key: str) -> Column:
    return F.col(f"_b_{_slot(key)}")


def _lookups(df: DataFrame, keys: Sequence[str], record: str) -> DataFrame:
    """Add ``_v_<key>`` (variant) for every key.

    One pass over a record finds many keys.  Keys that differ only in case are looked up
    in separate passes, since fields of one struct are told apart regardless of case.
    """
    passes: list[dict[str, str]] = []
    for key in keys:
        free = next((p for p in passes if key.lower() not in p), None)
        if free is None:
            passes.append(free := {})
        free[key.lower()] = key
    found = df.selectExpr("*", *[f"try_variant_get({record}, '$', 'struct<{', '.join(f'`{k}`: variant' for k in p.values())}>') AS _p_{i}"
                                 for i, p in enumerate(passes)])
    return found.select(*df.columns, *[F.col(f"_p_{i}")[k].alias(f"_v_{_slot(k)}") for i, p in enumerate(passes) for k in p.values()])


def with_fields(df: DataFrame, keys: Iterable[str], record: str = "rec") -> DataFrame:
    """Add ``_t_<key>`` (text) and ``_b_<key>`` (truthy) for every key.

    Each step is a projection of its own, so that a value is looked up once and its
    JSON type and text are found once.
    """
    keys = list(dict.fromkeys(keys))
    if all(f"_t_{_slot(k)}" in df.columns and f"_b_{_slot(k)}" in df.columns for k in keys):
        return df  # already extracted, e.g. a stored stage
    base, slots = df.columns, [_slot(k) for k in keys]
    typed = _lookups(df, keys, record).selectExpr("*", *[f"{f}(_v_{s}) AS {c}_{s}" for s in slots for f, c in (("schema_of_variant", "_k"), ("to_json", "_j"))])
    staged = typed.selectExpr("*", *[_TEXT.format(s) for s in slots]).selectExpr("*", *[_TRUTHY.format(s) for s in slots])
    cols = [f"{part}_{s}" for s in slots for part in ("_t", "_b")]
    # ``inline`` of a one-element array is an optimisation barrier: filters
    # on the extracted fields (say, "has an issuer") stay above it instead of
    # being pushed below with the whole extraction inlined a second time.
    return staged.select(F.inline(F.array(F.struct(*base, *cols))))


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_t_", "_b_"))])


def first_truthy(keys: Sequence[str]) -> Column:
    """Text of the first truthy value among ``keys`` (in order), else null."""
    return F.coalesce(*[F.when(truthy_col(k), text_col(k)) for k in keys])


def first_present_stripped(keys: Sequence[str]) -> Column:
    """Stripped text of the first value among ``keys`` that is non-empty once
    stripped of whitespace, else null."""
    return F.coalesce(*[F.nullif(strip(text_col(k)), F.lit("")) for k in keys])


def has_text(key: str) -> Column:
    """Present, not JSON null, and non-empty text once whitespace is stripped."""
    return F.coalesce(strip(text_col(key)) != F.lit(""), F.lit(False))
