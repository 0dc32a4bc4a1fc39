"""From raw documents to token files, stage by stage.

Every stage gets the documents that the one before it kept, in the columns of
``documents``; the last one returns where each document's token ids stand.
Documents are told apart by id and text together, so null and repeated ids lose
none. Null and blank texts go in the first stage; an empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricforge.llm.decontaminate import drop_leaks
from metricforge.llm.mixing import apply_mix, mix_sources
from metricforge.llm.quality import judge_quality, log_ratios
from metricforge.llm.queries import encode_documents, table, trusted_documents, weights_in_turn
from metricforge.llm.simhash import drop_near_duplicates
from metricforge.llm.text import fresh_name
from metricforge.llm.token_output import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and resemble the trusted ones."""
    ratios, verdict = log_ratios(docs, trusted_documents(spark, sf_dir)), fresh_name("quality", docs.columns)
    return judge_quality(docs, ratios, out=verdict).where(f"{verdict}.kept").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs, mix_sources(docs, weights_in_turn))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids written in Huffman-coded files, described by document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs, folder = table(spark, sf_dir, "documents"), new_folder(spark)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/stage-{i}")
        docs = spark.read.parquet(path)
    return docs
