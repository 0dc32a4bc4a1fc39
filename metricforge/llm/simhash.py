"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every text gets a 64-bit fingerprint of its word shingles; texts that share
most shingles differ in few bits. Fingerprints within ``max_bits`` are linked
and every connected group of documents gets one id.

Links are found without comparing all pairs. ``max_bits`` differing bits leave
at least two of ``max_bits + 2`` bit blocks equal, so linked fingerprints meet
under at least one key made of two blocks. The distinct fingerprints of a key
are put into a BK-tree, whose children are keyed by their integer Hamming
distance to the parent; a search follows only the edges within ``max_bits`` of
the searched fingerprint's own distance. A key with very many fingerprints is
dealt into shards, and every two shards meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.components import connected_components
from metricforge.llm.text import text_bytes
from metricforge.session import ensure_checkpoint_dir

#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16
#: Distinct fingerprints of one key in a shard.
SHARD = 4096
#: Pairs of a searched fingerprint and a tree's node that are looked at at a time.
FRONTIER = 1 << 22


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles (ASCII case ignored, repeats
    counted): a bit is set if more than half of the shingles' hashes have it.
    A text with fewer words is one shingle; one without words gives 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash`` and the fingerprint as a signed long ``fp`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle) for t in text_bytes(b.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, text_hash long, fp long")


class BKForest:
    """BK-trees over 64-bit fingerprints, one tree for each group, built and
    searched level by level for all of them at once. ``group`` numbers the
    trees from 0; a group's fingerprints are distinct."""

    def __init__(self, fps: np.ndarray, group: np.ndarray) -> None:
        self.fps, self.group = fps, group
        _, self.root = np.unique(group, return_index=True)
        node = self.root[group]
        rest = np.flatnonzero(node != np.arange(len(fps)))
        node, keys, children = node[rest], [], []
        while len(rest):
            slot = node * 65 + np.bitwise_count(fps[rest] ^ fps[node])  # a child's place: its parent and distance
            taken, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
            keys.append(taken)
            children.append(rest[first])
            node = rest[first][inverse]
            below = node != rest
            rest, node = rest[below], node[below]
        keys, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, children))
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one tree whose fingerprints differ in at most
        ``radius`` bits, the larger position first."""
        sizes = np.bincount(self.group)[self.group]
        part = np.cumsum(sizes) // FRONTIER
        for asked in np.split(np.arange(len(self.fps)), np.flatnonzero(np.diff(part)) + 1):
            node = self.root[self.group[asked]]
            while len(asked):
                apart = np.bitwise_count(self.fps[asked] ^ self.fps[node]).astype(np.int64)
                hit = (apart <= radius) & (asked > node)
                yield asked[hit], node[hit]
                low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
                count = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
                asked = np.repeat(asked, count)
                step = np.arange(len(asked)) - np.repeat(np.cumsum(count) - count, count)
                node = self.children[np.repeat(low, count) + step]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each position's smallest known relative) after linking a to b."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (label[a], label[b]):
            np.minimum.at(new, side, low)
        while (new[new] != new).any():
            new = new[new]
        if (new[a] == new[b]).all():
            return new
        label = new


def _links(fps: np.ndarray, group: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """For each fingerprint with a link inside its group, one link to the
    first member of its connected part: enough to connect them all."""
    label = np.arange(len(fps))
    for a, b in BKForest(fps.view(np.uint64), group).near(max_bits):
        if len(a):
            label = _merge(label, a, b)
    linked = np.flatnonzero(label != np.arange(len(fps)))
    x, y = fps[linked], fps[label[linked]]
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["hi", "lo"])


def block_masks(max_bits: int) -> list[int]:
    """For every two of ``max_bits + 2`` blocks of the 64 bits, their mask."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def fingerprint_links(fps: DataFrame, max_bits: int = 3, shard: int = SHARD) -> DataFrame:
    """Links ``hi`` > ``lo`` that connect all distinct fingerprints ``fp``
    within ``max_bits`` bits of each other, directly or through others."""
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keyed = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("band", "key"))
    large = (keyed.groupBy("band", "key").agg(F.count("*").alias("n")).where(F.col("n") > shard)
             .select("band", "key", F.ceil(F.col("n") / shard).cast("int").alias("shards")))
    # Fingerprints of a large key go to every pair of shards that has their own.
    own, other = F.pmod(F.xxhash64("fp"), F.col("shards")).cast("int"), F.col("other")
    met = (keyed.join(large, ["band", "key"], "left")
           .withColumn("own", own)
           .withColumn("other", F.explode(F.when(F.col("shards").isNull(), F.array(F.lit(0))).otherwise(
               F.array_remove(F.sequence(F.lit(0), F.col("shards") - 1), F.col("own")))))
           .select("band", "key", F.coalesce(F.least("own", other), F.lit(0)).alias("a"),
                   F.coalesce(F.greatest("own", other), F.lit(0)).alias("b"), "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            """Links of the groups held so far; the last one may go on unless ``last``."""
            nonlocal held
            all_rows = np.concatenate(held)
            new = np.r_[True, (all_rows[1:, :4] != all_rows[:-1, :4]).any(axis=1)]
            cut = len(all_rows) if last else int(np.flatnonzero(new)[-1])
            held = [all_rows[cut:]]
            group = np.cumsum(new[:cut]) - 1
            several = np.bincount(group, minlength=1)[group] > 1
            if several.any():
                fps_, group = np.ascontiguousarray(all_rows[:cut, 4][several]), group[several]
                yield _links(fps_, np.unique(group, return_inverse=True)[1], max_bits)

        for b in batches:
            held.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in b.columns]))
            if sum(map(len, held)) >= 1 << 18:
                yield from rows(False)
        if sum(map(len, held)):
            yield from rows(True)

    groups = ["band", "key", "a", "b"]
    return met.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(run, "hi long, lo long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int, text: str, key: str) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, the group's smallest id ``component_id``
    and its own name ``component`` (one of its fingerprints) for every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, text, key).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    parts = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    least = parts.join(distinct, "fp").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = parts.join(least, "component").select("fp", "component", "component_id")
    named = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(named, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing bits, the document included. Null,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows get equal results; a row without an id gets its group's id,
    which is null if no member has one. An empty table gives an empty result,
    and further columns of ``docs`` are ignored.
    """
    return _grouped(docs, shingle, max_bits, text, key).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest id (rows without an id come last). Rows are told apart by id and
    text, so one that shares its id with a copy elsewhere stays; of rows that agree
    in both one stays. Null and blank texts form one group. An empty table gives
    an empty result.
    """
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = (_grouped(docs, shingle, max_bits, text, key).groupBy("component").agg(F.min(own).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")))
    stays = F.xxhash64(docs[text]).eqNullSafe(first["first_hash"]) & docs[key].cast("long").eqNullSafe(first["first_id"])
    return docs.join(first, stays, "left_semi").dropDuplicates([key, text])
