"""Sharding, mixing and token files."""

import os
import zlib

import numpy as np
import pytest
from metricforge.llm.huffman import Huffman, code_lengths
from metricforge.llm.mixing import apply_mix, mix_sources, word_targets
from metricforge.llm.sharding import shard_documents
from metricforge.llm.token_output import new_folder, read_tokens, write_tokens
from pyspark.sql import functions as F


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_near_equal_bytes_and_gapless_slots(make_docs, prose, shards):
    rows = [(i, prose(i, i % 50) if i % 3 else "one large group of copies " * 4, f"s{i % 4}") for i in range(600)]
    docs = make_docs(rows).where("doc_id != 904").dropDuplicates(["doc_id"])
    got = shard_documents(docs, shards, {"length": F.length("text"), "source": F.crc32("source")}).collect()
    assert len(got) == docs.count()
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r)
    assert sorted(sizes) == list(range(shards))
    total = [sum(r["size"] for r in s) for s in sizes.values()]
    assert max(total) - min(total) <= 0.05 * sum(total) / shards
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in sizes.values())


def test_no_documents_to_shard_or_mix(make_docs):
    empty = make_docs([], odd=False)
    assert shard_documents(empty, 4, {"length": F.length("text")}).count() == 0
    assert mix_sources(empty, lambda s: {}).count() == 0


def test_word_targets_share_what_is_over():
    assert word_targets({"a": 100, "b": 100, "c": 10}, {"a": 1, "b": 1, "c": 2}) == {"a": 90, "b": 90, "c": 30}


def test_mix_meets_targets_and_repeats(make_docs, prose):
    rows = [(i, prose(i, 5 + i % 97), "abc"[i % 3]) for i in range(900)]
    docs = make_docs(rows)
    mix = lambda d: mix_sources(d, lambda s: {x: 1 + "abc".find(x or "a") for x in s}, block=70)
    got = mix(docs).collect()
    assert sorted(got) == sorted(mix(docs.repartition(5)).collect())
    assert len(got) == docs.count() and all(0 <= r.copies <= 3 for r in got)
    for s in "abc":
        taken = sum(r["size"] * r.copies for r in got if r.source == s)
        assert abs(taken / next(r.target for r in got if r.source == s) - 1) < 0.01
    taken = apply_mix(docs, mix(docs)).groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in taken.where("doc_id < 900").collect()} == {r.doc_id: r.copies for r in got if r.copies and r.doc_id < 900}


def test_codes_are_limited_and_decode_to_the_same_ids():
    ids = (np.random.default_rng(1).zipf(1.2, 70_000) % 9_000).astype(np.uint32)
    for some in (ids, ids[:1], ids[:300]):
        lengths = code_lengths(np.bincount(some), 15)
        assert lengths.max() <= 15 and (lengths > 0).sum() == len(set(some.tolist()))
        data, offsets = Huffman(lengths, 15).encode(some)
        assert (Huffman(lengths, 15).decode(data, offsets, len(some)) == some).all()


def test_token_files_hold_the_tokenizers_ids(spark, make_docs, prose):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    odd = ["don't I'LL s' 's a.. b, , . É. É.", "İstanbul ΑΣ. <|endoftext|>x <|ENDOFTEXT|>", "日本語　🎉🎉 12 3a4\x85\x1c\x00d",
           "ΑΣ. ΑΣ ΑΣ! it***.%% it a,. 12. ab.12. <|endoftext|>. नमस्ते. ß!"]
    docs = make_docs([(50 - i, t) for i, t in enumerate([*odd, *(prose(i, 300) for i in range(20))])])
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    got = read_tokens(spark, write_tokens(docs, model, new_folder(spark), 2)).orderBy("doc_id", "start").collect()
    start, plain = 0, Tokenizer.from_str(model)
    for g, r in zip(got, rows, strict=True):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (g.doc_id, g.start, g.n_tokens, zlib.crc32(g.ids)) == (r.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += g.n_tokens
    assert read_tokens(spark, write_tokens(docs.limit(0), model, new_folder(spark), 2)).count() == 0
