"""Documents that share an id, have none, or clash in column names."""

import os

import corpus_pipeline
import pytest
from metricforge.llm.mixing import apply_mix, mix_sources
from metricforge.llm.simhash import drop_near_duplicates
from pyspark.sql import functions as F


@pytest.fixture()
def clashing(spark, prose):
    """Six different texts; ids 7 and null occur twice, with extra columns."""
    ids = (7, 7, None, None, 8, 9)
    return spark.createDataFrame([(i, prose(100 + n, 80), "a", n, "x", 3) for n, i in enumerate(ids)],
                                 "doc_id long, text string, source string, copy_no int, quality string, copies int")


def test_documents_that_share_an_id_are_judged_apart(clashing):
    copy = clashing.where("copy_no = 0").withColumn("doc_id", F.lit(1).cast("long"))
    kept = drop_near_duplicates(clashing.union(copy)).collect()
    assert sorted((r.copy_no, r.doc_id) for r in kept if r.copy_no == 0) == [(0, 1)]
    assert sorted(r.copy_no for r in kept) == [0, 1, 2, 3, 4, 5]


def test_mix_keeps_documents_without_an_id(clashing):
    mix = mix_sources(clashing, lambda s: {x: 1 for x in s})
    taken = apply_mix(clashing, mix)
    assert taken.columns == clashing.columns and sorted(r.copy_no for r in taken.collect()) == [0, 1, 2, 3, 4, 5]


def test_whole_pipeline_on_odd_rows(spark, make_docs, prose, tmp_path):
    leak = prose(900, 60)
    good = [(i, prose(i, 120)) for i in range(60)]
    rows = [*good, (70, good[3][1]), (71, f"{good[4][1]} {leak}"), (None, prose(72, 120)), (5, prose(73, 120))]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert os.environ["TOKENIZER_DIR"]
    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(got, key=lambda i: (i is None, i)) == [*range(6), 5, *range(6, 60), None]
