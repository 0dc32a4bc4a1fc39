"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from metricforge.llm.spelling import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain(words, times=5):
    form, out = {}, {}
    for w, n in words.items():
        near = sorted((-m, x) for x, m in words.items() if one_edit(w, x))
        form[w] = (near[0][1], -near[0][0]) if near and -near[0][0] >= times * n else (None, None)
        out[w] = [n, len(near)]
    for w, (n, k) in out.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        out[w] = (form[w][0], root, n, k, form[w][1])
    return out


def test_groups_equal_the_comparison_of_all_pairs(spark):
    r, words = random.Random(4), {}
    for _ in range(40):  # made-up words with few letters, so that repeated letters meet at every place
        w = "".join(r.choices("abé", k=r.randint(1, 13)))
        for _ in range(14):
            words[w] = r.choice([5, 6, 25, 30, 150, 800])
            at, new = r.randrange(len(w) + 1), r.choice(["", "a", "b", "é"])
            w = w[:at] + new + w[at + r.randint(0, 1):] or "a"
    words = {w: n for w, n in words.items() if len(w) > 1}
    table = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long")
    got = {x.word: tuple(x)[1:] for x in group_variants(table).collect()}
    assert got == plain(words) and any(v[0] != v[1] and v[0] for v in got.values())
    assert group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(make_docs):
    rows = [(1, "Straße straße STRASSE, Ünder ünderr×÷ 日本語abcdefg’s"), (2, "abcdefg " * 70_000), (None, "x1abcdefg_abcdefg")]
    got = {r.word: r.n for r in count_words(make_docs(rows), least_count=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "ünderr×÷": 1, "abcdefg": 70_003, "y" * 50_000: 1}
    assert count_words(make_docs(rows)).count() == 1
