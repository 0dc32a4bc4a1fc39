import random

import numpy as np
import xxhash
from metricforge.llm.components import connected_components
from metricforge.llm.simhash import BKForest, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    group = {i: i for i in prints}
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i in prints}


def test_fingerprint_equals_the_plain_definition(prose):
    for text in (None, "", " ", "One", "Two words", "A a A a", prose(1, 300), "É " * 5):
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_equal_all_pairs(make_docs, prose):
    rows = []
    for i in range(60):
        words = prose(i % 12, 200).split()
        for at in random.Random(i).sample(range(200), i // 12):
            words[at] = "changed"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r for r in near_duplicates(make_docs(rows)).collect()}
    prints = {i: fingerprint((t or "").encode()) for i, t, *_ in [*rows, (900, None), (901, ""), (902, " "), (903, "word word"), (904, "y" * 50_000)]}
    want = plain_components(prints)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    kept = [r.doc_id for r in drop_near_duplicates(make_docs(rows)).collect()]
    assert sorted(kept) == sorted(set(want.values()))


def test_a_large_key_is_dealt_into_shards_without_losing_links(spark):
    rng = np.random.default_rng(3)
    base, prints = int(rng.integers(0, 1 << 62)), set()
    while len(prints) < 300:
        x = base
        for bit in rng.choice(64, rng.integers(0, 9), replace=False):
            x ^= 1 << int(bit)
        prints.add(x)
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fp long"), 3, shard=40)
    got = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    groups = plain_components({x: x for x in prints})
    for x in prints:
        for y in prints:
            if x in got and y in got:
                assert (got[x] == got[y]) == (groups[x] == groups[y])
    assert set(got) == {x for x in prints if sum(g == groups[x] for g in groups.values()) > 1}


def test_tree_search_equals_brute_force():
    fps = np.unique(np.random.default_rng(0).integers(0, 1 << 12, 300).astype(np.uint64))
    found = {(int(a), int(b)) for x, y in BKForest(fps, np.zeros(len(fps), np.int64)).near(2) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(fps)) for j in range(i) if int(fps[i] ^ fps[j]).bit_count() <= 2}


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([], odd=False)).count() == 0
