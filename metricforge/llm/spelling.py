"""Groups of spelling variants: words one edit apart, led by the most frequent.

Near words are found with asymmetric chunks. The shorter word of a pair gives two
disjoint chunks, its halves; the longer one gives its grams of the same length at
every place within one of a chunk's. One edit damages one half only, so the other
half is found among the grams. Halves of common words have thousands of partners,
so the rule is applied once more inside the damaged half: one half of that is whole
too. Both whole pieces make up the key, about three quarters of the word, and only
words that share a key are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.session import ensure_checkpoint_dir

#: Letters A-Z and U+00C0 to U+00FF as Latin-1 bytes, A-Z in lower case; all else as spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Different words that a task counts before it hands them on.
HELD = 1 << 18


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters of a text as Latin-1 bytes, one for each letter."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all whole texts, for words of at least
    ``least_letters`` letters and ``least_count`` occurrences. Texts are counted in
    place, so a common word costs a task one row, not one for each occurrence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in held], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

        for b in batches:
            for t in b.column(0).to_pylist():
                held.update([w for w in letter_runs(t) if len(w) >= least_letters])
                if len(held) >= HELD:
                    yield counted()
                    held.clear()
        yield counted()

    return (docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _pieces(longer_by: int) -> Column:
    """Keys of a word against partners ``longer_by`` letters shorter: the partner's
    length, which quarter the edit is in, and all letters outside of it. Letters
    after the edit stand ``longer_by`` places further on than in the partner."""
    w, size = F.col("word"), F.length("word") - longer_by
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*[
        F.struct(size.cast("int").alias("size"), F.lit(i).alias("quarter"),
                 F.concat(F.substring(w, F.lit(1), cuts[i].cast("int")), F.lit("|"),
                          F.substring(w, (cuts[i + 1] + longer_by + 1).cast("int"), F.length(w))).alias("rest"))
        for i in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``words`` (``word``, ``n``; each once) that differ by
    exactly one inserted, deleted or replaced letter, each pair once, with their
    counts ``n_a`` and ``n_b``."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(_pieces(0)))
    same = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(_pieces(0)), F.lit(True).alias("same"))
    longer = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(_pieces(1)), F.lit(False).alias("same"))
    met = chunks.join(same.union(longer), ["size", "quarter", "rest"]).where(~F.col("same") | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the end ``root`` of its chain of forms. Every round doubles the
    steps that a word has taken; chains are short, as each form is several times
    as frequent as the word before it."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return steps


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of
    ``words``, a table of different words with their counts ``n``.

    A word's form is the most frequent word near it (of equal ones the first in
    code-point order) if that is at least ``times`` as frequent; the root is the last
    word reached by following forms, the word itself if it has none. Words of fewer
    than two letters have no near ones. Null words are left out; an empty table gives
    an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")).checkpoint()
    near = near_words(words.where(F.length("word") >= 2))
    both = near.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).union(
        near.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best"))
    leads = -F.col("best.n") >= times * F.col("n")
    found = (words.join(best, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
                     F.when(leads, -F.col("best.n")).alias("form_n"))).checkpoint()
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
