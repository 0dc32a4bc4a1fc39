"""Quality rules, decontamination, licenses, toxicity, secrets and URLs."""

import random
from collections import defaultdict

from metricforge.llm.decontaminate import drop_leaks, find_leaks
from metricforge.llm.licenses import LICENSES, full_texts, patience, scan_licenses
from metricforge.llm.quality import judge_quality, log_ratios
from metricforge.llm.secret_scan import find_candidates, scan_secrets, train_secret_forest
from metricforge.llm.toxicity import find_toxic, train_toxicity
from metricforge.llm.url_filter import Rule, filter_urls
from pyspark.sql import functions as F


def plain_counts(text):
    text = text or ""
    words, seen, covered = text.split(), defaultdict(list), set()
    for i in range(len(words) - 7):
        seen[tuple(words[i:i + 8])].append(i)
    for places in seen.values():
        for i in places if len(places) > 1 else ():
            covered |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.split()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark, make_docs, prose):
    good = [(i, prose(i, 120)) for i in range(40)]
    marks = [f"{w}$$#" for w in prose(5, 30).split()]
    junk = [(100 + i, " ".join(marks[i * k * k % 29] for k in range(1, 121))) for i in range(1, 11)]
    line = prose(7, 12)
    repeated = [(200, "\n".join([line] * 5)), (201, prose(1, 60) + "\n" + line + "\nx\n" + line)]
    docs = make_docs(good + junk + repeated)
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)] + [(None,)], "doc_id long")
    smoothing = 1 << 10  # a small corpus needs little
    rows = judge_quality(docs, log_ratios(docs, trusted, smoothing=smoothing)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == plain_counts(r.text)
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert q.kept == (r.doc_id < 40 or r.doc_id == 201), r.doc_id
    for n in (2, 3):
        assert judge_quality(docs, log_ratios(docs, trusted, n), n).where("doc_id < 40 AND NOT quality.kept").count() == 0
    empty = make_docs([], odd=False)
    none = log_ratios(empty, trusted)
    assert (none.table.count(), none.other) == (0, 0) and judge_quality(empty, none).count() == 0


def test_quality_keeps_clean_texts_with_many_copies(spark, make_docs, prose):
    good = [(i, prose(i, 120)) for i in range(40)]
    hot = "\n".join(prose(500 + i, 30) for i in range(4))
    copies = [(1000 + i, hot) for i in range(300)] + [(2000 + i, f"{hot}\n{prose(i, 3)}") for i in range(300)]
    docs = make_docs(good + copies)
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    ratios = log_ratios(docs, trusted, smoothing=1 << 10)
    assert judge_quality(docs, ratios).where("doc_id >= 1000 AND NOT quality.kept").count() == 0
    for n in (1, 2):  # exact copies change no score
        some = [judge_quality(d, log_ratios(d, trusted, n, smoothing=1), n).where("doc_id <= 1000").select("doc_id", "quality.score")
                for d in (make_docs(good + copies[:300]), make_docs(good + copies[:1]))]
        assert sorted(some[0].collect()) == sorted(some[1].collect())


def test_quality_rejects_random_strings(spark, make_docs, prose):
    # Made-up junk: every word is a random string that no other text has.
    r = random.Random(3)
    junk = [(5000 + i, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(200))) for i in range(150)]
    docs = make_docs([(i, prose(i, 300)) for i in range(300)] + junk)
    trusted = spark.range(0, 300, 2).withColumnRenamed("id", "doc_id")
    kept = {x.doc_id for x in judge_quality(docs, log_ratios(docs, trusted)).where("quality.kept").collect()}
    assert kept == set(range(300))


def test_leaks_with_edits_and_clean_documents(spark, make_docs, prose):
    items = [(i, prose(1000 + i, n)) for i, n in enumerate((12, 30, 90))]
    benchmark = spark.createDataFrame([*items, (7, None), (8, "short"), (9, "")], "item_id long, text string")
    edited = items[1][1].replace("a", "", 3).upper().replace(" ", "\n ")
    part = items[2][1][len(items[2][1]) // 3:]
    rows = [(i, f"{prose(i, 50)} {t} {prose(i + 50, 50)}") for i, t in enumerate([items[0][1], edited, part, "nothing"])]
    docs = make_docs(rows)
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 0), (1, 1), (2, 2)]
    kept = drop_leaks(docs, benchmark)
    assert kept.schema == docs.schema and kept.count() == docs.count() - 3
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark, make_docs, prose):
    benchmark = spark.createDataFrame([(1, "Who wrote the red book?"), (2, "red book?"), (3, "the red book")], "item_id long, text string")
    docs = make_docs([(1, f"{prose(1, 40)} who wrote\nthe RED book? {prose(2, 9)}"), (2, "who wrote the red books?"), (3, "the red bookshop")])
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(1, 1)]
    assert drop_leaks(docs, benchmark).where("doc_id = 1").isEmpty()


def test_leaks_of_runs_that_begin_anywhere(spark, make_docs, prose):
    item = prose(77, 90)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = make_docs([(at, f"{prose(at, 30)} {item[at:at + 100]} {prose(at + 200, 30)}") for at in range(101)])
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == set(range(101))


def test_patience_and_license_notices(make_docs, prose):
    assert patience("a b c d e".split(), "x a c b d e".split()) in ([(0, 1), (1, 3), (3, 4), (4, 5)], [(0, 1), (2, 2), (3, 4), (4, 5)])
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"{prose(1, 40)}\n{notice}\n{prose(2, 40)}"), (2, f"{notice} {notice}"), (3, "the license version under which"), (4, prose(3, 99))]
    found = sorted((r.doc_id, r.license, r.first_word) for r in scan_licenses(make_docs(rows)).collect())
    assert found == [(1, "Apache-2.0", 40), (2, "Apache-2.0", 0), (2, "Apache-2.0", 8)]


def test_license_names_and_versions_decide(make_docs):
    texts = ["This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY-ND 4.0.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY 4.0."]
    found = {r.doc_id: r.license for r in scan_licenses(make_docs(enumerate(texts))).collect()}
    assert found.get(0) != "GPL-3.0-only" and found.get(1) != "CC-BY-4.0"
    assert (found[2], found[3]) == ("GPL-3.0-only", "CC-BY-4.0")


def test_headers_and_titles_of_common_licenses(make_docs):
    header = """# This program is free software{} you can redistribute it and/or modify
        # it under the terms of the GNU {} as published by
        # the Free Software Foundation{} either version {} of the License, or
        # (at your option) any later version.
        # This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the
        # GNU General Public License for more details."""
    texts = {
        "GPL-2.0-or-later (header)": header.format(";", "General Public License", ";", 2),
        "GPL-3.0-or-later (header)": header.format(":", "General Public License", ",", 3),
        "LGPL-2.1-or-later (header)": header.format(";", "Lesser General Public License", ";", 2.1),
        "AGPL-3.0-or-later (header)": header.format(":", "Affero General Public License", ",", 3),
        "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "MIT (notice)": "Licensed under the MIT license",
        "MIT (SPDX line)": "// SPDX-License-Identifier: MIT\n#include <stdio.h>",
        "Apache-2.0 (SPDX line)": "# SPDX-License-Identifier: Apache-2.0",
        "GPL-2.0-or-later (SPDX line)": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "Apache-2.0 (notice)": "Licensed under the Apache License 2.0",
        "BSD-3-Clause (notice)": "It is released under the terms of the BSD 3-Clause License, see below.",
        "CC0-1.0 (notice)": "Licensed under CC0 1.0 Universal",
        "BSD-2-Clause (full text)": LICENSES["BSD-2-Clause (full text)"],
        "BSD-3-Clause (full text)": LICENSES["BSD-3-Clause (full text)"],
    }
    found = sorted((r.doc_id, r.license) for r in scan_licenses(make_docs(enumerate(texts.values()))).collect())
    assert found == list(enumerate(texts))


def test_long_licenses_as_a_whole(make_docs, prose):
    whole, texts = full_texts(), {}
    for name, versions in whole.items():
        for text in versions:
            text = text.replace("{", "").replace("}", "")
            texts[len(texts)] = (name, f"{prose(1, 50)}\n{text}\n{prose(2, 50)}")
            texts[len(texts)] = (name, text.lower().replace("\n", "\n// ").replace(" the ", " ", 9))
            texts[len(texts)] = (None, text[len(text) // 2:])
    mention = "The GNU General Public License, Version 3, 29 June 2007 and the Apache License, Version 2.0, January 2004 are long texts."
    texts[len(texts)] = (None, mention)
    found = scan_licenses(make_docs([(i, t) for i, (_, t) in texts.items()])).where("license LIKE '%full text%'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in texts.items() if name]


def test_toxicity_on_unseen_documents(spark, make_docs, prose):
    # Made-up insults mark the made-up toxic texts.
    rows = [(i, prose(i, 60) + (" you Grumbold! " if i % 4 == 0 else " ") + ("vexling" if i % 8 == 0 else "") + prose(-i, 9)) for i in range(400)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 8 == 0), int(i % 4 == 0)) for i in range(200)] + [(900, None, None)], "doc_id long, threat int, toxic int")
    found = {r.doc_id for r in find_toxic(docs, train_toxicity(docs, labels, ["threat", "toxic"])).collect()}
    assert found == {i for i in range(400) if i % 4 == 0}
    assert find_toxic(docs, train_toxicity(docs, labels.limit(0), ["toxic"])).count() == 0


def test_secrets_on_unseen_documents(make_docs, prose):
    # Made-up keys; long words and numbers are the false positives.
    import hashlib
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"{prose(i, 20)} password={key(i)} {prose(i, 3)} 1234567890123456789 mentionthethatwithable") for i in range(60)]
    found = find_candidates(make_docs(rows, odd=False))
    assert found.count() == 180 and {r.before[-9:] for r in found.where("place = 0").collect()} == {"password="}
    labelled = found.where("doc_id < 30").withColumn("is_secret", F.col("before").endswith("password=").cast("int"))
    got = scan_secrets(make_docs(rows), train_secret_forest(labelled)).collect()
    assert {(r.doc_id, r.secret_sha256) for r in got if r.doc_id < 900} == {(i, hashlib.sha256(key(i).encode()).hexdigest()) for i in range(60)}


def test_no_labelled_findings_find_no_secrets(make_docs):
    docs = make_docs([], odd=False)
    forest = train_secret_forest(find_candidates(docs).withColumn("is_secret", F.lit(1)))
    assert forest is None and scan_secrets(make_docs([(1, "password=hunter2!")]), forest).count() == 0


def test_short_values_of_named_secrets_are_candidates(make_docs):
    # Made-up passwords.
    rows = [(1, "login with password=hunter2! today"), (2, 'PASSWORD: "Tr0ub4dor".'), (3, '{"api_key": "k3y-99"}'), (4, "the password is short: see below")]
    found = find_candidates(make_docs(rows, odd=False)).collect()
    assert sorted((r.doc_id, r.candidate) for r in found) == [(1, "hunter2!"), (2, "Tr0ub4dor"), (3, "k3y-99")]


def test_url_rules_and_terms(spark):
    rules = [Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/de/")]
    urls = {
        None: ("", "", None, "allow"), "no url": ("", "", None, "allow"),
        "http://WWW.A.org/x/1?q": ("www.a.org", "/x/1", "a.org/x/", "block"),
        "http://a.org?x/": ("a.org", "", None, "allow"),
        "http://casino.org/X/": ("casino.org", "/X/", "org/", "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "http://occasinox.net/loads/bet": ("occasinox.net", "/loads/bet", None, "allow"),
        "http://free.net/bets#a": ("free.net", "/bets", None, "block"),
        "http://b.com/de/é": ("b.com", "/de/é", "com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got == list(urls.values())


def test_url_vocabulary_in_several_languages(spark):
    # Made-up addresses.
    bad = ["https://apuestas-gratis.test/", "https://x.test/kredit/kostenlos", "https://rencontres.test/?q=gratuit", "https://www.kasino.test"]
    good = ["https://city-library.test/free-entry", "https://farmers-market.test/credits", "https://uni.test/kurse/kredit", "https://museo.test/gratis/gratis",
            "https://news.test/2024/adulthood-and-loans", "https://essex.test/windows/tracking"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    blocked = {r.page_id for r in filter_urls(pages).where("verdict = 'block'").collect()}
    assert blocked == set(range(len(bad)))
