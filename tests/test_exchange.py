"""CSV and JSON list files give back exactly what was written (all texts are made up)."""

import glob
import json

import pytest
from pyspark.sql import types as T

from esgcredit.sources.exchange import read_csv, read_json_list, write_csv, write_json_list

TEXTS = [None, "", " ", "n/a", "007", '"', 'a "b", c', "two\nlines", "cr\r\nlf\r", "\\", "\\N", "\\\\N", "Åäö, é", "'", ",", "#x", "null", "NaN", "\t x ", "{}", "[,]", "},{"]
SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("t", T.StringType()), T.StructField("x", T.DoubleType())])


@pytest.fixture(scope="module")
def table(spark):
    numbers = [None, 0.1, -1e300, 5e-324, float("inf"), 123456789.123456789, 3.0]
    return spark.createDataFrame([(i, t, numbers[i % len(numbers)]) for i, t in enumerate(TEXTS)] + [(None, "last", 1.0)], SCHEMA)


def test_csv_round_trip(spark, table, tmp_path):
    path = write_csv(table.repartition(3), f"file://{tmp_path}/t", order=["n"])
    back = read_csv(spark, path, SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert read_csv(spark, write_csv(table.limit(0), f"file://{tmp_path}/e"), SCHEMA).count() == 0


def test_csv_without_a_column_is_refused(spark, table, tmp_path):
    path = write_csv(table.drop("x"), f"file://{tmp_path}/t")
    with pytest.raises(Exception):
        read_csv(spark, path, SCHEMA).collect()


def _written(path):
    return json.loads("".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*"))))


def test_json_list_is_one_valid_ordered_list(spark, table, tmp_path):
    rows = table.where("n is not null and n % 7 <> 4").repartition(4)
    write_json_list(rows, f"file://{tmp_path}/l", ["n"])
    found = _written(f"{tmp_path}/l")
    assert [(r["n"], r["t"], r["x"]) for r in found] == sorted(map(tuple, rows.collect()))
    assert sorted(map(tuple, read_json_list(spark, f"file://{tmp_path}/l", SCHEMA).collect()), key=lambda r: r[0]) == sorted(map(tuple, rows.collect()))
    write_json_list(rows.limit(0), f"file://{tmp_path}/none", ["n"])
    assert _written(f"{tmp_path}/none") == [] and read_json_list(spark, f"file://{tmp_path}/none", SCHEMA).count() == 0


@pytest.mark.parametrize("indent", [None, 2])
def test_lists_of_other_programs_are_read_in_splits(spark, tmp_path, indent):
    items = [{"n": i, "t": t, "x": 1.5, "more": {"a": [{"b": "}"}]}} for i, t in enumerate(TEXTS * 20)]
    (tmp_path / "l.json").write_text(json.dumps([*items, 7, "{}"], indent=indent))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_json_list(spark, f"file://{tmp_path}/l.json", SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.n, r.t) for r in rows if r.t is not None) == sorted((i["n"], i["t"]) for i in items if i["t"] is not None)
    assert len(rows) == len(items)
