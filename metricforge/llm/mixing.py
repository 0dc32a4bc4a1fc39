"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words. A document is taken as often as its
source's rate says in whole copies; the fraction that remains is decided by
the cube method, which moves the documents' inclusion probabilities through
the null-space of two constraints, the number of documents and the number of
words, until each is 0 or 1. The sample then meets both totals almost exactly.

The moves run in blocks of bounded size. Each block leaves at most two
undecided documents; those of all blocks meet in the next round, and only the
last two of a source are settled by choice.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import fresh_name, n_words
from metricforge.session import ensure_checkpoint_dir

#: Documents in a block.
BLOCK = 20_000


def word_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float = 3.0) -> dict:
    """Words to take from each source: all words shared by weight, but no more
    than ``most`` times a source's own; what is over goes to the others."""
    out, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    free = {s for s in sizes if weights[s] > 0}
    while free:
        share = left / math.fsum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > most * sizes[s]}
        for s in full or free:
            out[s] = float(most * sizes[s] if full else share * weights[s])
        left -= math.fsum(out[s] for s in full)
        free = free - full if full else set()
    return out


def cube_flight(size: list[float], chance: list[float], rng: random.Random, land: bool) -> list[float]:
    """``chance`` after moving it, with its sum and its size-weighted sum kept,
    until at most two values lie between 0 and 1. With ``land`` those become 0
    or 1 too, in the way that keeps the size-weighted sum closest, and single
    choices are turned over where that brings it closer still."""
    p, held, rest = list(chance), [], iter(range(len(chance)))
    while True:
        while len(held) < 3 and (i := next(rest, None)) is not None:
            if 0 < p[i] < 1:
                held.append(i)
        if len(held) < 3:
            break
        a, b, c = (size[i] for i in held)
        move = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(held, move) if m)
        down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(held, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(held, move):
            x = p[i] + step * m
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        held = [i for i in held if 0 < p[i] < 1]
    if land and held:
        due = sum(size[i] * p[i] for i in held)
        picks = [[k >> j & 1 for j in range(len(held))] for k in range(1 << len(held))]
        best = min(picks, key=lambda x: abs(sum(size[i] * v for i, v in zip(held, x)) - due))
        for i, v in zip(held, best):
            p[i] = float(v)
        # One long document can still be far off in a small source: others make up for it.
        off = math.fsum(s * (x - c) for s, x, c in zip(size, p, chance))
        for i in sorted(range(len(p)), key=lambda i: -size[i]):
            change = size[i] * (1 - 2 * p[i])
            if abs(off + change) < abs(off):
                p[i], off = 1 - p[i], off + change
    return p


def _round(rows: DataFrame, blocks: int, seed: int) -> DataFrame:
    """One round of moves in at most ``blocks`` blocks a source."""
    def fly(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "order", "doc_id"], ascending=False, kind="stable")
        rng = random.Random(f"{seed} {blocks} {group['block'].iloc[0]} {group['source_no'].iloc[0]}")
        chance = cube_flight(group["size"].tolist(), group["chance"].tolist(), rng, land=blocks == 1)
        return group.assign(chance=chance)[["doc_id", "text_hash", "size", "source_no", "order", "copies", "chance"]]

    block = F.pmod(F.xxhash64("order", F.lit(blocks)), F.lit(blocks)).alias("block")
    schema = "doc_id long, text_hash long, size long, source_no int, order long, copies int, chance double"
    return rows.select("*", block).groupBy("source_no", "block").applyInPandas(fly, schema).checkpoint()


def mix_sources(docs: DataFrame, weigh: Callable[[list], Mapping], most: int = 3, seed: int = 0, block: int = BLOCK,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash``, ``size`` (words), ``source``, ``source_size``,
    ``target`` (its source's) and ``copies`` (0 to ``most``) for every row of ``docs``.

    ``weigh`` gets the list of sources, null among them if it occurs, and
    returns their weights; a mix names its sources, so their list is small.
    Null and blank texts have size 0. Repeated rows are decided one by one;
    reruns and other partitionings of the input choose the same documents.
    An empty table gives an empty result; further columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), n_words(F.col(text)).alias("size"),
                        F.col(source).cast("string").alias("source")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = {r["source"]: r["size"] for r in totals}
    targets = word_targets(sizes, weigh(list(sizes)), most)
    plan = []
    for i, (s, size) in enumerate(sizes.items()):
        rate = min(targets[s] / size, most) if size else 0.0
        whole = math.floor(rate + 1e-12)
        plan.append((i, s, size, targets[s], whole, max(0.0, rate - whole)))
    plan = F.broadcast(spark.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, copies int, chance double"))
    rows = (sized.join(plan.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "text_hash", "size", "source_no", F.xxhash64("doc_id", "text_hash", F.lit(seed)).alias("order"),
                    "copies", "chance"))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    done, rows = rows.where(~undecided), rows.where(undecided)
    most_rows = max((r["n"] for r in totals), default=0)
    while most_rows:
        blocks = math.ceil(most_rows / block)
        moved = _round(rows, blocks, seed)
        done, rows = done.union(moved.where(~undecided)), moved.where(undecided)
        most_rows = 2 * blocks if blocks > 1 else 0
    return done.join(plan.drop("copies", "chance"), "source_no").select(
        "doc_id", "text_hash", "size", "source", "source_size", "target", (F.col("copies") + F.col("chance").cast("int")).alias("copies"))


def apply_mix(docs: DataFrame, mix: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it. Documents are told
    apart by id (null like any other) and text; of rows that agree in both, one
    stands for all and comes as often as the mix takes them together. An empty
    table gives an empty result."""
    times = (mix.groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"))
             .agg(F.sum("copies").cast("int").alias("mix_copies")).where("mix_copies > 0"))
    same = F.xxhash64(docs[text]).eqNullSafe(times["mix_hash"]) & docs[key].cast("long").eqNullSafe(times["mix_id"])
    taken = docs.dropDuplicates([key, text]).join(times, same)
    copies = F.explode(F.sequence(F.lit(1), times["mix_copies"])).alias(fresh_name("copy", docs.columns))
    return taken.select(*[docs[c] for c in docs.columns], copies).select(docs.columns)
