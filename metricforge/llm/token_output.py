"""Token ids of whole texts in compact binary files.

Texts are tokenized, every document gets an end id, and all ids are written in
ascending order of the documents' ids, Huffman-coded from their global counts.
The files are Parquet: ``codebook`` has the code length of every id, ``blocks``
the coded ids in binary values that can be decoded on their own. Spark writes
and commits both, so a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.huffman import Huffman, code_lengths
from metricforge.llm.text import text_bytes
from metricforge.session import ensure_checkpoint_dir, shared_dir

#: Ids after which a block ends, with the document that reaches them.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker keeps (the first it meets, so the frequent ones),
#: and the longest of them in bytes.
KEPT_WORDS, KEPT_BYTES = 1_000_000, 32

BLOCKS = ("part int, first long, doc_id array<long>, n_tokens array<long>, offsets array<long>, data binary")


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space, so that a text's
    ids are those of its words; the ids of frequent words are looked up."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(model).encode_batch_fast
        self.known: dict[bytes, bytes] = {}
        parts = json.loads(model)["model"]
        vocabulary, suffix = parts.get("vocab", {}), parts.get("end_of_word_suffix")
        self.ends = np.zeros(max([0, *vocabulary.values()]) + 1 if suffix else 0, bool)
        if suffix:
            self.ends[[i for w, i in vocabulary.items() if w.endswith(suffix)]] = True
        # Marks that the tokenizer cuts off from the letters before them. With ids
        # that mark an end, equal ids prove the cut.
        self.marks = "".join(m for m in ".,!?;:*#$%&" if suffix and self._each(["ab" + m])[0] == b"".join(self._each(["ab", m]))).encode()

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.encode(texts, add_special_tokens=False)]

    def _ids(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each word. Marks at its end have ids of their own. Letters end
        in one id that marks an end, so they are encoded as one text, which is faster."""
        cut, texts = {}, {}
        for w in words:
            stem, text = w.rstrip(self.marks) if self.marks else w, None
            if stem != w and (text := stem.decode("utf-8", "replace")).isalpha():
                cut[w] = stem, w[len(stem):]
                if stem not in self.known:
                    texts[stem] = text
                if cut[w][1] not in self.known:
                    texts[cut[w][1]] = cut[w][1].decode()
            else:
                texts[w] = w.decode("utf-8", "replace")
        out, letters = {}, [w for w, t in texts.items() if t.isalpha()] if len(self.ends) else []
        if letters:
            ids = np.array(self.encode([" ".join([texts[w] for w in letters])], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends[np.minimum(ids, len(self.ends) - 1)]) + 1
            if len(ends) == len(letters):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                out = {w: data[a:b] for w, a, b in zip(letters, [0, *ends], ends)}
        rest = [w for w in texts if w not in out]
        out.update(zip(rest, self._each([texts[w] for w in rest])))
        for w, (stem, marks) in cut.items():
            out[w] = (out.get(stem) or self.known[stem]) + (out.get(marks) or self.known[marks])
        return out

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        new = self._ids(set(words).difference(self.known))
        self.known.update(new)
        out = b"".join(map(self.known.__getitem__, words))
        full = len(self.known) > KEPT_WORDS
        for w in new:
            if full or len(w) > KEPT_BYTES:
                del self.known[w]
        return np.frombuffer(out, "<u4")


@lru_cache(maxsize=1)
def worker_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it has met."""
    return WordTokenizer(model)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``packed``, the compressed ids of its text and the end id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack, end = worker_tokenizer(tokenizer), zstandard.ZstdCompressor(level=1).compress, np.uint32(end_id)
        for b in batches:
            packed = [pack(np.append(encode(t), end).tobytes()) for t in text_bytes(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, packed binary")


def _unpack(column: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (np.frombuffer(unpack(x), "<u4") for x in column.to_pylist())


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often every id occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for b in batches:
            for some in batched(_unpack(b.column(0)), 500):
                new = np.bincount(np.concatenate(some), minlength=len(counts))
                counts = new + np.pad(counts, (0, len(new) - len(counts)))
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    found = tokens.select("packed").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r["id"] for r in found), default=0) + 1, np.int64)
    for r in found:
        out[r["id"]] = r["n"]
    return out


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, text: str = "text", key: str = "doc_id") -> str:
    """Writes the token ids of ``docs`` under ``path`` and returns it.

    ``tokenizer`` is the content of a tokenizer's JSON file, one that
    drops white space. Documents stand in ascending order of ``key``, nulls first;
    of equal ids, in the order of a hash of their texts. A null text has only its
    end id. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    tokens = tokenize(docs, tokenizer, end_id, text, key).checkpoint()  # tokenizing is the costly part: once is enough
    lengths = code_lengths(count_ids(tokens))
    book = [(i, int(n)) for i, n in enumerate(lengths)]
    spark.createDataFrame(book, "id int, length int").coalesce(1).write.parquet(f"{path}/codebook")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first = Huffman(lengths), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(x) for x in ids]
            data, offsets = code.encode(np.concatenate(ids))
            row = {"part": part, "first": first, "doc_id": keys, "n_tokens": sizes, "offsets": offsets, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for b in batches:
            for k, new in zip(b.column(0).to_pylist(), _unpack(b.column(1))):
                keys.append(k)
                ids.append(new)
                held += len(new)
                if held >= BLOCK_IDS:
                    yield block()
                    first, keys, ids, held = first + held, [], [], 0
        if ids:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_id", longs), ("n_tokens", longs),
                        ("offsets", longs), ("data", pa.binary())])
    order = ["doc_id", F.xxhash64("packed")]
    tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids`` (little-endian unsigned 32-bit integers) of
    every document in the files that :func:`write_tokens` wrote."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").collect()
    lengths = np.array([r["length"] for r in book], np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda t, n: t + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in parts], np.cumsum([0, *(r["n"] for r in parts)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Huffman(lengths)
        for b in batches:
            for row in b.to_pylist():
                sizes = np.array(row["n_tokens"])
                ends = np.cumsum(sizes)
                ids = code.decode(row["data"], np.array(row["offsets"]), int(ends[-1])).astype("<u4")
                start = before[row["part"]] + row["first"] + ends - sizes
                texts = pa.array([ids[e - n:e].tobytes() for n, e in zip(sizes, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()), pa.array(start), pa.array(sizes), texts],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def new_folder(spark: SparkSession) -> str:
    """A path for one run's token files in the cluster's shared folder."""
    return f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
