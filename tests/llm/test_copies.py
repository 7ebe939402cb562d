"""Large groups of copies that are near their original but not each other (made-up words)."""

import numpy as np
import pytest

from esgcredit.llm.near_duplicates import find_near_duplicates


def shingles(words, width=5):
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def components(sets, percent):
    """Smallest member of each one's component, by comparing all pairs."""
    root = list(range(len(sets)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if 100 * both >= percent * (len(a) + len(b) - both):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [top(x) for x in range(len(sets))]


@pytest.mark.parametrize("copies, with_original", [(2000, True), (250, False)])
def test_copies_around_one_original(spark, copies, with_original):
    rng = np.random.default_rng(copies)
    original = [f"w{k}" for k in rng.integers(0, 5000, 300)]
    texts = []
    for c in range(copies):
        words = list(original)
        for place in rng.choice(300, 6, replace=False):
            words[place] = f"new{c}-{place}"
        texts.append(words)
    if with_original:
        texts.insert(copies // 2, original)
        want = [0] * len(texts)
    else:
        want = components([shingles(t) for t in texts], 80)
        assert len(set(want)) > 20
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in find_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
