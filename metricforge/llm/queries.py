"""The training-data operators over the landed tables of one folder.

Every function takes the session and the folder that holds ``<table>.parquet``,
and applies its operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.llm.decontaminate import find_leaks
from metricforge.llm.html_extract import extract_pages
from metricforge.llm.licenses import scan_licenses
from metricforge.llm.mixing import mix_sources
from metricforge.llm.quality import judge_quality, log_ratios
from metricforge.llm.resample import resample
from metricforge.llm.sharding import shard_documents, text_size
from metricforge.llm.simhash import near_duplicates
from metricforge.llm.token_output import new_folder, read_tokens, write_tokens
from metricforge.llm.url_filter import Rule, filter_urls

#: Rules that come before the URL vocabulary.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Shards of the corpus.
SHARDS = 16
#: The tokenizer's file in the folder TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return table(spark, source_dir, "labels").where("quality = 1").select("doc_id")


def weights_in_turn(sources: list[str | None]) -> dict[str | None, int]:
    """Weights 1, 2, 3 and again, for the sources in code point order, null last."""
    return {s: 1 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, source_dir, "documents"))


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice that stands in a document."""
    return scan_licenses(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a passage of a benchmark item."""
    return find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document. The shards' bytes are near equal
    (``law``), so a further shard would move documents among all of them and
    ``grown_shard`` is null."""
    docs = table(spark, source_dir, "documents")
    dimensions = {"length": F.log2(text_size(F.col("text"))), "source": F.crc32("source"), "doc_id": F.col("doc_id")}
    return shard_documents(docs, SHARDS, dimensions).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts, score and verdict of every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, trusted_documents(spark, source_dir))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return judge_quality(docs, ratios).select("doc_id", *[f"quality.{c}" for c in counts])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    mix = mix_sources(table(spark, source_dir, "documents"), weights_in_turn)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(table(spark, source_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(table(spark, source_dir, "pages"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents of some length, drawn to resemble the benchmark."""
    return resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of ``docs`` and describes every document as read
    back from the files. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    spark = docs.sparkSession
    path = write_tokens(docs, tokenizer, new_folder(spark), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids."""
    return encode_documents(table(spark, source_dir, "documents"))
