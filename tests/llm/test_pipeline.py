"""The corpus pipeline on a whole small table."""

from __future__ import annotations

import corpus_pipeline

from serieslake.sources.tables import read_table


def test_stages(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert after.columns == columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
    assert 0 < docs.count() < read_table(spark, small_dir, "documents").count()


def test_run_packs_each_kept_document(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("start = 0").count() == packed.select("doc_id").distinct().count() > 0
