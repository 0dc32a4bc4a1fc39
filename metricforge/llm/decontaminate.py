"""Benchmark decontamination by q-gram counting and banded alignment.

A benchmark text is cut into overlapping passages. A copy of a passage with at
most ``k`` edits still shares ``m - q + 1 - k * q`` of its character q-grams with
it (the q-gram lemma), and these lie on neighbouring diagonals. So shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach that
number are aligned. Nothing within the edit budget is missed.

Letter case (ASCII) and the kind and amount of white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import text_bytes

#: Bytes of a q-gram: one 64-bit number.
Q = 8
#: Bytes of a passage, and its edit budget as a share of them.
PASSAGE, BUDGET = 100, 0.1
#: Bytes from one passage's begin to the next: the edits bridge half of them at
#: either end, so every run as long as a passage is found wherever it begins.
STEP = int(2 * PASSAGE * BUDGET)
#: Benchmark texts with fewer bytes have no edit budget: they must stand in a
#: document word for word.
SHORTEST = 32
#: Fewest words of such a text; one or two words are no sign of a copy.
FEWEST_WORDS = 3
#: The largest benchmark in bytes, as every worker holds all of it.
MAX_BENCHMARK = 100_000_000
#: Bytes of texts that are searched at a time, except where one text is longer.
AT_A_TIME = 1 << 22
_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalize(text: bytes | None) -> bytes:
    return b" ".join((text or b"").lower().split())


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


class Passages:
    """The benchmark's passages, indexed by their q-grams."""

    def __init__(self, items: Iterable[tuple[int, bytes | None]]) -> None:
        self.item, self.text = [], []
        self.short: dict[int, dict[bytes, set[int]]] = {}
        for item, raw in items:
            text = normalize(raw)
            n = text.count(b" ") + 1
            if len(text) < SHORTEST and n >= FEWEST_WORDS:
                self.short.setdefault(n, {}).setdefault(text, set()).add(item)
            if len(text) >= SHORTEST:
                last = max(len(text) - PASSAGE, 0)
                for at in [*range(0, last, STEP), last]:
                    self.item.append(item)
                    self.text.append(text[at:at + PASSAGE])
        size = np.array([len(t) for t in self.text], np.int64)
        self.size = size
        self.edits = np.minimum((size * BUDGET).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - self.edits * Q
        grams = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), Q).copy().view("<u8")[:, 0] for t in self.text]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[_slots(self.grams)] = True

    def _shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` with a q-gram of any passage, and its number."""
        places, grams = [], []
        for shift in range(Q):  # the q-grams that begin at every eighth byte are numbers already
            some = np.frombuffer(text, "<u8", (len(text) - shift) // Q, shift)
            at = np.flatnonzero(self.maybe[_slots(some)])
            places.append(at * Q + shift)
            grams.append(some[at])
        place, gram = np.concatenate(places), np.concatenate(grams)
        number = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        found = self.grams[number] == gram
        order = np.argsort(place[found])
        place, number = place[found][order], number[found][order]
        # A band needs so many q-grams within a passage's reach: stray ones go at once.
        few, reach = int(self.least.min()), PASSAGE + int(self.edits.max())
        dense = np.flatnonzero(place[few - 1:] - place[:len(place) - few + 1] <= reach) if len(place) >= few else place[:0]
        mark = np.zeros(len(place) + 1, np.int64)
        np.add.at(mark, dense, 1)
        np.add.at(mark, dense + few, -1)
        kept = np.cumsum(mark[:-1]) > 0
        return place[kept], number[kept]

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Place in ``text``, passage and edits of every passage found. Texts
        may be joined by line feeds, over which no passage reaches."""
        if not self.text or len(text) < Q:
            return []
        place, number = self._shared(text)
        times = self.times[number]
        entry = np.repeat(self.first[number] - np.cumsum(times) + times, times) + np.arange(times.sum())
        passage, diagonal = self.passage[entry], np.repeat(place, times) - self.place[entry]
        width = self.edits[passage] + 1
        band = diagonal // width
        shift = len(text) + PASSAGE + 2
        keys = np.concatenate([passage * 2 * shift + band + shift, passage * 2 * shift + band - 1 + shift])
        keys, counts = np.unique(keys, return_counts=True)
        full = counts >= self.least[keys // (2 * shift)]
        passage, band = keys[full] // (2 * shift), keys[full] % (2 * shift) - shift
        found = []
        for k in np.unique(self.edits[passage]):
            for m in np.unique(self.size[passage[self.edits[passage] == k]]):
                same = (self.edits[passage] == k) & (self.size[passage] == m)
                found += self._align(text, passage[same], band[same] * (k + 1), int(m), int(k))
        return found

    def _align(self, text: bytes, passage: np.ndarray, low: np.ndarray, m: int, k: int) -> list[tuple[int, int, int]]:
        """Aligns passages of ``m`` bytes along the diagonals of their bands,
        widened by the ``k`` edits, with free ends in the text."""
        if not len(passage):
            return []
        wide = 2 * (k + 1) + 2 * k
        start = low - k
        padded = np.concatenate([np.full(PASSAGE + k + 2, 10, np.uint8), np.frombuffer(text, np.uint8), np.full(m + wide + PASSAGE, 10, np.uint8)])
        at = (start + PASSAGE + k + 2)[:, None] + np.arange(wide)
        want = np.frombuffer(b"".join(self.text[p] for p in passage), np.uint8).reshape(-1, m)
        steps = np.arange(wide)
        cost = np.zeros((len(passage), wide), np.int64)
        for i in range(m):
            new = cost + (padded[at + i] != want[:, i:i + 1])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - steps, axis=1) + steps
        best = cost.argmin(axis=1)
        edits = cost[np.arange(len(passage)), best]
        return [(int(max(s + b, 0)), int(p), int(e)) for s, b, p, e in zip(start, best, passage, edits) if e <= k]

    def _whole(self, text: bytes) -> set[int]:
        """The short items that stand in a normalized text word for word."""
        words, found = text.split(b" ") if self.short else [], set()
        for n, known in self.short.items():
            for run in known.keys() & set(map(b" ".join, zip(*(words[i:] for i in range(n))))):
                found |= known[run]
        return found

    def search(self, texts: list[bytes | None]) -> dict[tuple[int, int], tuple[int, int]]:
        """For each text's number and benchmark item found in it: how many
        passages, and the fewest edits of one."""
        out: dict[tuple[int, int], tuple[set, int]] = {}
        held, starts, size = [], [], 0
        for i, t in enumerate(texts):
            clean = normalize(t)
            out.update(((i, item), ({-1}, 0)) for item in self._whole(clean))
            held.append(clean)
            starts.append(size)
            size += len(clean) + 1
            if size >= AT_A_TIME or i == len(texts) - 1:
                first = i + 1 - len(held)
                for place, p, edits in self.find(b"\n".join(held) + b"\n" * Q):
                    key = (first + int(np.searchsorted(starts, min(place + self.edits[p], size - 1), "right")) - 1, self.item[p])
                    seen, least = out.get(key, (set(), edits))
                    out[key] = (seen | {p}, min(least, edits))
                held, starts, size = [], [], 0
        return {k: (len(seen), least) for k, (seen, least) in out.items()}


def _collect(benchmark: DataFrame, item: str, text: str) -> list[tuple[int, bytes]]:
    """The benchmark's texts, once their size is known to be small."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MAX_BENCHMARK:
        raise ValueError(f"the benchmark has {size} bytes; up to {MAX_BENCHMARK} fit each worker: search it in parts")
    return [(r[0], r[1].encode()) for r in benchmark.select(F.col(item).cast("long"), text).where(F.col(text).isNotNull()).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """``doc_id``, ``item_id``, ``passages`` (how many of the item's passages)
    and ``edits`` (fewest of one) for every benchmark item found in a document.

    Null and empty texts contain nothing; repeated documents are reported each,
    repeated benchmark items once. Long texts are searched whole. Without
    documents or benchmark texts the result is empty.
    """
    items = _collect(benchmark, item, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items)
        for b in batches:
            found = passages.search(text_bytes(b.column(1)))
            columns = [[k[0] for k in found], [k[1] for k in found], [v[0] for v in found.values()], [v[1] for v in found.values()]]
            ids = b.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.int32(), pa.int32())))],
                                             ["doc_id", "item_id", "passages", "edits"])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, item_id long, passages int, edits int")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage. Rows with
    a null or blank text stay, repeated rows share their fate, and an empty table
    or benchmark changes nothing."""
    items, column = _collect(benchmark, item, text), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items)
        for b in batches:
            keep = np.ones(b.num_rows, bool)
            keep[[i for i, _ in passages.search(text_bytes(b.column(column)))]] = False
            yield b.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
