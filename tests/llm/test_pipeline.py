"""Every stage from raw documents to batches, over a small made-up table with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeioustrn", k=6)) for _ in range(n))
    passage = prose(60)
    texts = [prose(80) for _ in range(40)] + [f"{prose(50)} {passage} {prose(20)}" for _ in range(2)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    # made up: insults, texts without an id, two texts under one id, repeated rows, empty and null texts
    rows += [(i, f"you worthless idiot {prose(30)} you scum", "en", "a", 0) for i in range(50, 60)]
    rows += [(None, prose(70), None, None, None), (None, prose(70), "en", "b", 1), (90, prose(70), "en", "a", 1), (90, prose(70), "en", "a", 1),
             rows[0], (91, "", "en", "a", 0), (92, None, "en", "b", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, None, int(i >= 50)) for i in [*range(40), *range(50, 60)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, folder).cache()
    assert clean.count() == docs.count() - 10 and not clean.filter("doc_id between 50 and 59").count()
    single = pipeline.drop_near_copies(spark, clean, folder).cache()
    texts = {r.text for r in clean.filter("text != ''").collect()}
    assert {r.text for r in single.filter("text != ''").collect()} == texts
    assert single.count() == len(texts) + 1
    cut = pipeline.cut_repeats(spark, single, folder).cache()
    assert cut.count() == single.count()
    assert all(r.n_chars <= 70 * 7 + 1 for r in cut.filter("doc_id in (40, 41)").collect())
    mixed = pipeline.mix_sources(spark, cut, folder).cache()
    assert {r.text for r in mixed.collect()} <= {r.text for r in cut.collect()}
    assert pipeline.pack_batches(spark, mixed, folder).count() == mixed.count()


def test_no_documents(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
