"""Resampling of documents towards a target distribution.

Every document has hashed word features. The target's and the corpus's counts of
each feature bucket give an array of gains; a document's weight is the mean gain of
its features, and random noise on the weight turns "the k highest scores" into a
sample without replacement in which likelier documents come more often.

The k-th score is found without sorting the corpus. Each round takes some random
documents' keys as pivots, counts exactly how many documents lie above, at and
below each, and goes on between the two pivots around the k-th place. Only the
winners are sorted and ranked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import text_bytes
from metricforge.operators.ranking import row_numbers
from metricforge.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Words with fewer than this many words never take part in the draw.
LEAST_WORDS = 20
#: Pivots of a round: each one narrows the search about that many times.
PIVOTS = 32
#: Words hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 18
#: A-Z in lower case, other ASCII characters than letters and digits as spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: bytes | None, longest: int = 2, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of 1 to ``longest`` words of a text, in blocks.
    Words are runs of letters, digits and characters beyond ASCII."""
    words = (text or b"").translate(_FOLD).split(b" ")
    words = [w for w in words if w]
    for at in range(0, len(words), BLOCK):
        for n in range(1, longest + 1):
            part = words[at:at + BLOCK + n - 1]
            runs = part if n == 1 else map(b" ".join, zip(*(part[i:] for i in range(n))))
            yield np.fromiter(map(zlib.crc32, runs), np.uint32) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Every task sends
    one row of counts for a bucket, however many texts it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for t in text_bytes(b.column(0)):
                for found in feature_buckets(t, longest, buckets):
                    np.add.at(total, found, 1) if len(found) < 256 else np.add(total, np.bincount(found, minlength=buckets), out=total)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in texts.select(text).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in
    the corpus, both with one more feature in every bucket."""
    n = len(corpus)
    ratio = (target + 1.0) * (float(corpus.sum()) + n) / ((corpus + 1.0) * (float(target.sum()) + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", key: str = "doc_id", longest: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain
    of a text's features (0 without any), for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.zeros((b.num_rows, 3), np.int64)
            for i, t in enumerate(text_bytes(b.column(1))):
                total = 0
                for j, found in enumerate(feature_buckets(t, longest, len(gains))):
                    rows[i, 0] += len(found) if j % longest == 0 else 0
                    rows[i, 1] += len(found)
                    total += int(gains[found].sum())
                rows[i, 2] = total // max(int(rows[i, 1]), 1)
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, rows.T)], ["doc_id", "n_words", "n_features", "weight"])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_score(weight: Column, doc_id: Column, seed: int = 7) -> Column:
    """``weight`` plus a thousand times Gumbel noise drawn from the document's id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (drawn.cast("double") + 0.5) / 4294967296.0
    return weight + F.floor(-1000.0 * F.log(-F.log(uniform)))


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int | None] | None:
    """The ``k``-th of the rows' keys (``score`` falling, then ``doc_id`` rising,
    null ids last), found by distributed quickselect; None for k = 0.

    ``rows`` is read once for the pivots and once for the counts of every round, so
    it should be stored. A round keeps about one in ``pivots`` of the keys.
    """
    if k <= 0:
        return None
    # A smaller key comes first; a missing id is greater than any other.
    key = F.struct((-F.col("score")).alias("s"), F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("d"))
    left, seed = rows.select(key.alias("key"), F.xxhash64("doc_id", "score").alias("hash")), 0
    low = high = None

    def literal(p) -> Column:
        return F.struct(F.lit(p["s"]).cast("long").alias("s"), F.lit(p["none"]).alias("none"), F.lit(p["d"]).cast("long").alias("d"))

    while True:
        inside = left
        if low is not None:
            inside = inside.where(F.col("key") > literal(low))
        if high is not None:
            inside = inside.where(F.col("key") < literal(high))
        drawn = inside.orderBy(F.xxhash64("hash", F.lit(seed)), "key").select("key").limit(pivots).collect()
        ps = sorted({tuple(r["key"]): r["key"] for r in drawn}.items())
        counts = inside.agg(*[c for _, p in ps for c in (F.count_if(F.col("key") < literal(p)), F.count_if(F.col("key") == literal(p)))]).first()
        for i, (_, p) in enumerate(ps):
            before, equal = counts[2 * i], counts[2 * i + 1]
            if before < k <= before + equal:
                return -p["s"], None if p["none"] else p["d"]
            if k <= before:
                high = p
                break
            low, passed = p, before + equal
        else:
            i = len(ps)
        k -= passed if i else 0
        seed += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, text: str = "text", key: str = "doc_id",
             least_words: int = LEAST_WORDS, longest: int = 2, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row
    of ``docs``; ``target`` has the texts that the sample shall resemble.

    Of the documents with at least ``least_words`` words ``percent`` in a hundred are
    drawn: those with the highest scores, of equal ones those with smaller ids. They
    are ranked from 1; all others have no rank. Null and blank texts have weight 0
    and are never drawn. Rows without an id share their noise and come last among
    equals; of repeated rows at the last place as many are drawn as still fit. Empty
    tables give an empty result or gains of 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    count = partial(bucket_counts, text=text, longest=longest, buckets=buckets)
    gains = bucket_gains(count(docs), count(target))
    rows = (weigh(docs, gains, text, key, longest).withColumn("score", gumbel_score(F.col("weight"), F.col("doc_id"), seed))).checkpoint()
    eligible = rows.where(F.col("n_words") >= least_words)
    k = percent * eligible.count() // 100
    last = kth_key(eligible.select("doc_id", "score"), k)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    if last is None:
        return rows.withColumn("rank", F.lit(None).cast("long")).select(columns)
    score, doc_id = last
    not_after = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    wins = F.coalesce((F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & not_after)), F.lit(False))
    ranked = row_numbers(rows.where(wins), [], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.select(columns).unionByName(rows.where(~wins).withColumn("rank", F.lit(None).cast("long")).select(columns))
