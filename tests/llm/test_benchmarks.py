"""Benchmark passages and ranked search against plain Python (all texts are made up)."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from esgcredit.llm.decontamination import find_benchmark_passages, remove_passages
from esgcredit.llm.lexical_search import top_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    vocabulary = [*(f"w{i}" for i in range(60)), "Éa", "É", "x_y", "Ж-Ж", "A1"]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, say(int(rng.integers(10, 25)))) for i in range(12)] + [(20, "Only four words, here"), (21, "w1"), (22, "..."), (23, None), (24, "")]
    items += [(25, items[0][1]), (26, items[3][1] + " more words"), (9, items[9][1])]
    docs = [(i, say(int(rng.integers(0, 120)))) for i in range(150)]
    docs += [(200 + i, f"{say(20)}, {(items[i][1] or '').upper().replace('É', 'É')}! {say(5)}") for i in range(15)]
    docs += [(300, None), (301, ""), (302, " \n"), (303, "only FOUR words\there"), (304, "only four words"), (305, say(5000)), (0, "w1 w2"), (200, docs[150][1])]
    docs += [(400 + i, items[5][1]) for i in range(40)]
    return docs, items


def passages(docs, items, width=10):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(width, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        out.append((doc, len(w), len(hit), sorted(map(str, found))))
    return sorted(out, key=repr)


def frames(spark, docs, items):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string").repartition(5)
    return docs, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_passages_equal_brute_force(spark, texts, block_bytes):
    docs, items = frames(spark, *texts)
    got = find_benchmark_passages(docs, items, block_bytes=block_bytes).collect()
    hit = lambda r: sum(r.spans[1::2]) - sum(r.spans[::2])
    assert sorted(((r.doc_id, r.n_words, hit(r), list(r["items"])) for r in got), key=repr) == passages(*texts)


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before this, there was much more to say é: {item.upper()}! And after it comes even more of that kind."), (2, item), (3, "clean"), (4, None)]
    docs, items = frames(spark, docs, [(1, item)])
    rows = {r.doc_id: r.text for r in remove_passages(docs, items).collect()}
    assert rows == {1: "Before this, there was much more to say é: ! And after it comes even more of that kind.", 3: "clean", 4: None}


def ranking(docs, items, k=10):
    counted = [(d, Counter(words(t))) for d, t in docs]
    counted = [(d, c, c.total()) for d, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, tf, n in counted:
            m = 25 + 75 * n * n_docs // n_terms
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in words(text)), doc))
        best = sorted((-s, d) for s, d in scores if s > 0)[:k]
        out += [(item, r, d, -s) for r, (s, d) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_search_equals_brute_force(spark, texts, block_bytes):
    got = top_documents(*frames(spark, *texts), block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == ranking(*texts)


def test_empty_tables(spark, texts):
    docs, items = frames(spark, *texts)
    assert top_documents(docs.limit(0), items).count() == top_documents(docs, items.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).where(F.size("items") > 0).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).agg(F.sum("n_words")).first()[0] == sum(len(words(t)) for _, t in texts[0])
