"""Text and truth of record fields for every JSON type."""

import pytest
from pyspark.sql import functions as F

from esgcredit.functions import jsontext as J
from esgcredit.functions.text import strip

VALUES = [
    ('"a b"', "a b", True), ('""', "", False), ('"0"', "0", True), ('"null"', "null", True), ("null", None, False),
    (r'"\"a\\\n\u00e6\""', '"a\\\n\u00e6"', True), ('"æ 3.0"', "æ 3.0", True), ("-3.0", "-3.0", True),
    ("0", "0", False), ("7", "7", True), ("-0.0", "0.0", False), ("3.0", "3.0", True), ("1.50", "1.5", True),
    ("0.00000012", "0.00000012", True), ("12345678901234567890", "12345678901234567890", True), ("false", "false", False),
    ("[]", "[]", False), ("{}", "{}", False), ("[1,2]", "[1,2]", False), ('{"a":1}', '{"a":1}', False),
]


@pytest.fixture(scope="module")
def fields(spark):
    rows = [(i, f'{{"Name": {value}, "name": "other"}}') for i, (value, _, _) in enumerate(VALUES)]
    records = spark.createDataFrame(rows, "id int, body string").select("id", F.parse_json("body").alias("rec"))
    return J.with_fields(records, ["Name", "name", "absent"])


def test_text_and_truth_of_each_type(fields):
    found = fields.orderBy("id").select(J.text_col("Name"), J.truthy_col("Name"), J.text_col("name"), J.text_col("absent"), J.truthy_col("absent")).collect()
    assert [tuple(r) for r in found] == [(text, truth, "other", None, False) for _, text, truth in VALUES]


def test_fields_are_read_by_compiled_expressions(fields):
    """Lambda functions are interpreted value by value, which dominated the time of large feeds."""
    assert "lambda" not in fields._jdf.queryExecution().optimizedPlan().toString()


def test_one_pass_over_a_record_finds_many_fields(spark):
    records = spark.range(1).select(F.parse_json(F.lit('{"To": 1, "to": 2, "From": 3}')).alias("rec"))
    fields = J.with_fields(records, ["To", "From", "Name", "to"])
    assert fields.select(*[J.text_col(k) for k in ("To", "From", "Name", "to")]).first()[:] == ("1", "3", None, "2")
    plan = fields._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_variant_get(rec#") == 2  # "To" and "to" need a pass each


def test_strip_removes_every_whitespace_character(spark):
    spaces = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isspace()]
    texts = [*[f"{c}a{c}b{c}{c}" for c in spaces], "".join(spaces), "​a", ""]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").orderBy("id").select(strip("t")).collect()
    assert [r[0] for r in found] == [t.strip() for t in texts]
