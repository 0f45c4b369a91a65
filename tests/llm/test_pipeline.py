"""The document pipeline: what each stage keeps, and odd tables.

The insults are made up for the tests.
"""

import os
import random

import corpus_pipeline
from tests.llm.frames import DOCUMENTS


def test_every_stage_does_its_work(spark, scratch):
    rng = random.Random(11)
    texts = [" ".join(rng.choices(["the", "and", "house", "river", "green", "walk", "stone", "over"], k=400))
             for _ in range(60)]
    insulted = {i: t + " you blithering nincompoop" for i, t in enumerate(texts[:20])}
    rows = [(i, insulted.get(i, t), "en") for i, t in enumerate(texts)]
    rows += [(100, texts[30], "en"), (101, texts[31] + " end", "en"), (102, "123 456", None), (103, None, None)]
    docs = spark.createDataFrame([(i, t, g, "src0", 1, 5) for i, t, g in rows], DOCUMENTS + ", score int")
    folder = os.path.join(scratch, "pipeline")
    spark.createDataFrame([(i, int(i < 20)) for i in range(60)], "doc_id long, toxic int").write.parquet(
        folder + "/labels.parquet")
    kept, left = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    everything = {i for i, _, _ in rows}
    assert everything - kept[0] == set(range(20))
    assert kept[0] - kept[1] == {102, 103}
    assert kept[1] - kept[2] == {30}
    assert kept[2] - kept[3] == {101}
    docs.write.parquet(folder + "/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept[3]


def test_stages_accept_empty_tables(spark, scratch):
    folder = os.path.join(scratch, "empty")
    spark.createDataFrame([], DOCUMENTS).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(folder + "/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
