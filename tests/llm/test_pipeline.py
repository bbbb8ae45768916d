"""The pipeline's stages on odd rows: nulls, repeats, ties, clashing columns and an empty table."""

import pytest

import corpus_pipeline
from tests.llm.rows import documents, empty

COPY_STAGES = [corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies]


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    """A folder whose labels are an empty table, so the base rules decide alone."""
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", COPY_STAGES)
def test_one_of_each_group_of_copies_stays(spark, stage):
    docs = documents(spark)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and stage(spark, empty(spark), "").count() == 0
    rows = kept.collect()
    normal = [(r.text or "").translate({c: c + 32 for c in range(65, 91)}) for r in rows]
    assert len(set(normal)) == len(normal)
    before = {(r.doc_id, r.text) for r in docs.collect()}
    assert {(r.doc_id, r.text) for r in rows} <= before


@pytest.mark.parametrize("stage", [corpus_pipeline.good_quality, corpus_pipeline.mixed_sources])
def test_stages_that_choose_rows_keep_them_whole(spark, stage, unlabelled):
    docs = documents(spark)
    kept = stage(spark, docs, unlabelled)
    assert kept.columns == docs.columns and stage(spark, empty(spark), unlabelled).count() == 0
    assert kept.count() and kept.exceptAll(docs.unionAll(docs)).isEmpty()


def test_every_row_is_encoded(spark):
    docs = documents(spark)
    found = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert sorted(map(str, ((r.doc_id, r.decoded) for r in found))) == sorted(map(str, ((r.doc_id, r.text or "") for r in docs.collect())))
    assert corpus_pipeline.token_ids(spark, empty(spark), "").count() == 0


def test_stages_come_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "exact duplicates", "near-duplicates", "source mix", "token ids"]
