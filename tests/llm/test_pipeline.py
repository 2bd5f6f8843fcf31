"""The corpus pipeline over a table with nulls and repeated texts, and over an empty one."""

import corpus_pipeline
from loomstat.session import materialize


def test_all_stages_on_odd_rows(spark, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for docs in (source, source.limit(0)):
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = materialize(stage(spark, docs, odd_dir), spark, name)
            assert docs.columns == source.columns
            assert docs.count() <= before
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
        assert {r.doc_id for r in pieces.select("doc_id").collect()} == kept
        assert bool(kept) == bool(before)
