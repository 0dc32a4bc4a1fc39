"""Quality rules: base counts of every text and a log-likelihood ratio between
a trusted target and the raw corpus.

Both sides are multinomials over hashed word n-grams. A text's score is the
mean log ratio of its n-grams, so long and short texts compare alike, and
every text under the threshold is rejected. The same text always gets the same
verdict. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import WORD, fresh_name, words
from metricforge.session import ensure_checkpoint_dir

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Ratios are summed as whole millionths, so that every order of adding gives the same score.
MILLION = 1_000_000
#: Lines with a larger share than one in so many count once; no more than so many
#: lines can have one.
COMMON = 1_000_000
#: Fewest draws from the raw corpus that smooth the target.
SMOOTHING = 1 << 14
#: Most trusted documents that the target is estimated from.
MAX_TRUSTED = 50_000
#: Mean log ratio below which a text is rejected. On held-out trusted texts the
#: lowest scores are about -0.1; texts of other kinds reach -0.4 to -3.
THRESHOLD = -0.3


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def _chained(hashes: Column, apart: int) -> Column:
    """Every hash combined with the one ``apart`` places on (the last ones with none)."""
    return F.zip_with(hashes, F.slice(hashes, apart + 1, F.greatest(F.size(hashes) - apart, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def _ngrams(hashes: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, from hashes of the words."""
    width, runs = 1, hashes
    while width < n:
        step = min(width, n - width)
        runs, width = _let(runs, partial(_chained, apart=step)), width + step
    return F.slice(runs, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0))) if n > 1 else runs


def _covered(runs: Column, n: int) -> Column:
    """The number of words inside runs of ``n`` words that occur twice or more."""
    def places(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def total(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(n)), F.lit(n)))
        return F.aggregate(gaps, F.lit(0), lambda t, g: t + g)

    ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(_let(ordered, places), total)).otherwise(0)


def _lines(text: Column, n: int) -> Column:
    """A text's lines; for runs of ``n`` words each with the ``n - 1`` lines after
    it, without blank ones, so that runs which begin in a line are whole."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    if n == 1:
        return lines
    return _let(F.filter(lines, lambda x: x.rlike(WORD)), lambda full: F.transform(
        full, lambda _, i: F.array_join(F.slice(full, i + 1, F.lit(n)), "\n")))


def _grams(text: Column, n: int) -> Column:
    """A text's n-grams, each hashed to one of 2^32 buckets."""
    runs = words(text) if n == 1 else _ngrams(F.transform(words(text), lambda w: F.xxhash64(w)), n)
    return F.transform(runs, lambda g: F.hash(g))


class Ratios(NamedTuple):
    """Log ratios in millionths: ``table`` has the ``gram`` and ``ratio`` of the
    trusted texts' n-grams, ``other`` is that of every n-gram they lack."""

    table: DataFrame
    other: int


def log_ratios(docs: DataFrame, trusted: DataFrame, n: int = 1, smoothing: int = SMOOTHING,
               max_trusted: int = MAX_TRUSTED, text: str = "text", key: str = "doc_id") -> Ratios:
    """For each hashed n-gram, log of its share in trusted texts over its share
    in all texts.

    All of ``docs`` are counted. A line that makes up more than one in ``COMMON``
    counts once, however often it occurs: many copies or near copies of a text don't
    make its words common. ``trusted`` names the target's
    documents by ``key``; of more than ``max_trusted``, those with the smallest
    hashed ids are used. All n-grams that they lack get the same ratio, so the
    others alone are counted one by one, and the table's size depends on the
    trusted texts, not on the corpus. The target is smoothed with as many draws
    from the raw corpus as it has n-grams, and no fewer than ``smoothing``: few
    trusted texts judge mildly, and none not at all.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ids = (trusted.select(key).where(F.col(key).isNotNull()).distinct()
           .orderBy(F.xxhash64(key), key).limit(max_trusted))
    texts = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    labelled = texts.join(F.broadcast(ids), key, "left_semi")
    times = (texts.select(F.explode(_lines(F.col("text"), n)).alias("line")).groupBy(F.xxhash64("line").alias("common"))
             .agg(F.count("*").alias("times"))).checkpoint()
    lines = times.agg(F.sum("times")).first()[0] or 0
    common = F.broadcast(times.where((F.col("times") > 1) & (F.col("times") > lines / COMMON)))
    grams = _grams(F.col("line"), n)
    if n > 1:  # the runs that begin in the first of the joined lines
        grams = F.slice(grams, F.lit(1), F.size(words(F.substring_index("line", "\n", 1))))

    def each_gram(some: DataFrame) -> DataFrame:
        return (some.select(F.explode(_lines(F.col("text"), n)).alias("line"))
                .select(F.xxhash64("line").alias("common"), grams.alias("grams"))
                .join(common, "common", "left").select("times", F.explode("grams").alias("gram")))

    once = (F.count_if(F.col("times").isNull()) + F.round(F.coalesce(F.sum(1 / F.col("times")), F.lit(0.0)), 3))
    target = each_gram(labelled).groupBy("gram").agg(once.alias("target")).checkpoint()
    known = F.broadcast(target.withColumnRenamed("gram", "known"))
    counts = (each_gram(texts).join(known, F.col("gram") == F.col("known"), "left")
              .groupBy("known", "target").agg(once.alias("raw"))).checkpoint()
    all_raw, all_target = (x or 0.0 for x in counts.agg(F.sum("raw"), F.sum("target")).first())
    draws = max(all_target, smoothing)
    share = F.col("target") * F.lit(all_raw) / F.col("raw")
    ratio = F.log((share + draws) / F.lit(all_target + draws))
    table = counts.where("known IS NOT NULL").select(F.col("known").alias("gram"), F.round(MILLION * ratio).cast("long").alias("ratio"))
    # An n-gram that no text has is as new to the target as one that only other texts have.
    return Ratios(table, round(MILLION * math.log(draws / (all_target + draws))))


def judge_quality(docs: DataFrame, ratios: Ratios, n: int = 1, threshold: float = THRESHOLD, min_words: int = 20,
                  max_repeated: int = 30, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out`` of counts, score and verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of eight that occur twice or more),
    ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeated``
    percent repeated), ``kept`` and ``score``, the mean log ratio. A null text
    counts as empty: zero counts, score 0, rejected by the base rules. Repeated
    rows get equal results; a column named like ``out`` is replaced. Only sums of
    ratios travel to the documents, which are matched by hashes of the whole row.
    """
    keep = [c for c in docs.columns if c.lower() != out.lower()]
    w, h, a, b = (fresh_name(x, docs.columns) for x in ("words", "hashes", "row_hash", "row_hash2"))
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = [F.xxhash64(*keep).alias(a), F.xxhash64(F.lit(1), *keep).alias(b)]
    scores = (docs.select(*hashed, _grams(F.col(text), n).alias("grams")).select(a, b, F.explode("grams").alias("gram"))
              .join(F.broadcast(ratios.table), "gram", "left").groupBy(a, b)
              .agg((F.sum(F.coalesce("ratio", F.lit(ratios.other))) / F.count("*") / MILLION).alias("score")))
    symbols = sum((F.octet_length(body) - F.octet_length(F.replace(body, F.lit(c), F.lit(""))) for c in SYMBOLS), F.lit(0))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = (docs.select(*keep, *hashed, words(F.col(text)).alias(w))
               .select(*keep, a, b, w, F.transform(w, lambda x: F.xxhash64(x)).alias(h))
               .select(*keep, a, b, F.struct(
                   F.size(w).cast("long").alias("n_words"),
                   F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                   symbols.cast("long").alias("n_symbols"),
                   _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                   _let(_ngrams(F.col(h), 8), lambda r: _covered(r, 8)).cast("long").alias("n_repeat_words")).alias(out)))
    failed = (F.col(f"{out}.n_words") < min_words) | (100 * F.col(f"{out}.n_repeat_words") > max_repeated * F.col(f"{out}.n_words"))
    score = F.coalesce(scores["score"], F.lit(0.0))
    judged = F.col(out).withField("base_failed", failed).withField("kept", ~failed & (score >= threshold)).withField("score", score)
    return (counted.join(scores, [a, b], "left")
            .select(*[F.col(c) for c in keep], judged.alias(out)))
