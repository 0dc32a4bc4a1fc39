"""Resampling towards a target, against a plain version over all rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from metricforge.llm.resample import kth_key, resample


def plain(docs, target, percent=25):
    def features(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    S, T, out, able = s.total(), t.total(), {}, []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        able += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_scores_and_ranks_equal_the_plain_version(spark, make_docs, prose):
    texts = [(i, prose(i, 5 + i % 60) + (" É’s Über_x\t42-a" if i % 3 else "")) for i in range(400)]
    docs = make_docs(texts).dropDuplicates(["doc_id"])
    target = spark.createDataFrame([(prose(i, 80),) for i in range(0, 40, 4)] + [(None,)], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resample(docs, target).collect()}
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert got == want and sum(v[3] is not None for v in got.values()) > 50


def test_repeated_rows_and_missing_ids_fill_the_draw_exactly(spark, prose):
    rows = [(None, prose(1, 30))] * 50 + [(3, prose(2, 30))] * 50 + [(4, "short")]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"), percent=60).collect()
    assert len(got) == 101 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 61))
    assert resample(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("pivots", [1, 3, 32])
def test_kth_key_with_many_ties(spark, pivots):
    r = random.Random(pivots)
    rows = [(r.choice([None, *range(40)]), r.choice([-5, 0, 0, 0, 7])) for _ in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, score long").cache()
    ordered = sorted(rows, key=lambda x: (-x[1], x[0] is None, x[0] or 0))
    assert kth_key(table, 0) is None
    for k in (1, 2, 77, 150, 299, 300):
        assert kth_key(table, k, pivots) == (ordered[k - 1][1], ordered[k - 1][0])
