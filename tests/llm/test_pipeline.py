"""The corpus pipeline on the small corpus, stage by stage."""

import corpus_pipeline
from tests.conftest import data_dir
from trackfold.llm.storage import read, written


def test_stages_keep_columns_and_clean_documents(spark):
    path = data_dir("sf0.01")
    docs = read(spark, path, "documents")
    columns, left = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, path), "stage")
        assert docs.columns == columns, name
        kept = {r.doc_id: r.text for r in docs.collect()}
        assert len(kept) == docs.count() and kept.keys() <= left.keys()
        assert len(kept) >= 0.85 * len(left), name
        assert name == "repeated passages" or all(kept[d] == left[d] for d in kept)
        left = kept
    assert len({(t or "").lower() for t in left.values()}) == len(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in packed.collect()} == left.keys()
