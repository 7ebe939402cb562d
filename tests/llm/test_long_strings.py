"""Secrets in very long strings and in texts full of keys (all made up)."""

import random
import time

import pytest
from pyspark.sql import functions as F

from esgcredit.llm import secret_scan

ALWAYS = [1.0] * len(secret_scan.ALPHABET) ** 2


@pytest.mark.parametrize("name, count", [("one string", 1), ("many keys", 5_000), ("joined ids", 10_000)])
def test_time_stays_in_proportion(spark, name, count):
    rng = random.Random(1)
    key = lambda length: "".join(rng.choices(secret_scan.ALPHABET[:62], k=length))
    text = {"one string": lambda: key(1_000_000), "many keys": lambda: " ".join(key(40) for _ in range(count)),
            "joined ids": lambda: "/".join(["AKIA" + "B7" * 8] * count)}[name]()
    docs = spark.createDataFrame([(text,)], "text string")
    began = time.time()
    assert secret_scan.find_secrets(docs, ratios=ALWAYS).select(F.size("secrets")).first()[0] == count
    assert time.time() - began < 60


def test_the_model_does_not_depend_on_partitions(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices(secret_scan.ALPHABET, k=rng.randrange(4, 30))) for _ in range(20)) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    one, other = (secret_scan.learn_random_strings(docs.repartition(n), sample=100) for n in (2, 7))
    assert one == other
    assert secret_scan.find_secrets(docs.limit(0), ratios=ALWAYS).count() == 0
