"""Each stage of the corpus pipeline on documents made up for the test, with columns whose names stages use themselves."""

import random

import pytest
from corpora import words
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ["hits", "words", "spans", "kept", "removed", "copy", "copies", "document_key", "kept_id", "n_bytes", "column_0"]
INSULTS = ["grumfuzzle", "snarkwort", "blightnose", "mudgulper"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """``folder, documents``: 600 texts, each third one with made-up insults, labelled in the folder."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        text = words(rng, 80)
        if i % 3 == 0:
            for bad in rng.sample(INSULTS, 2):
                text.insert(rng.randrange(80), bad)
        rows.append((i, " ".join(text), "en", "ab"[i % 2]))
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(600)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def frame(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumns(
        {name: F.concat(F.lit(name), "doc_id") for name in CLASHING})


def result(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING if r.doc_id is not None)
    return rows


def test_toxic_documents_go(spark, corpus):
    folder, rows = corpus
    left = {r.doc_id for r in result(pipeline.drop_toxic, spark, frame(spark, [*rows, (900, None, None, None)]), folder)}
    assert 900 in left and {i for i in left if i % 3} == {i for i in range(600) if i % 3} and len(left) < 415


def test_one_document_of_each_group_stays(spark, corpus):
    folder, rows = corpus
    texts = [r[1] for r in rows[:3]]
    near = texts[0] + " and more"
    docs = frame(spark, [(5, texts[0], "en", "a"), (3, near, "en", "b"), (9, texts[1], "en", "a"), (9, texts[1], "en", "a"),
                         (7, None, "en", "a"), (8, "", "en", "a"), (10, texts[2], None, None)])
    left = result(pipeline.drop_near_duplicates, spark, docs, folder)
    assert sorted(r.doc_id for r in left) == [3, 7, 8, 9, 10]


def test_repeated_passages_are_cut_out(spark, corpus):
    folder, rows = corpus
    shared = rows[0][1][:300]
    docs = frame(spark, [(1, "A: " + shared + " :a", "en", "a"), (2, "B. " + shared + " .b", "en", "a"), (3, "alone", "en", "a")])
    left = {r.doc_id: (r.text, r.n_chars) for r in result(pipeline.cut_repeated_passages, spark, docs, folder)}
    # The spaces beside the passage stand in both texts, too.
    assert left == {1: ("A::a", 4), 2: ("B..b", 4), 3: ("alone", 5)}


def test_mix_repeats_whole_documents(spark, corpus):
    folder, rows = corpus
    left = result(pipeline.mix_sources, spark, frame(spark, [*rows, (900, "", None, None)]), folder)
    times = {}
    for r in left:
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert set(times.values()) == {1, 2} and 900 not in times
    assert sum(len(r.text.split()) for r in left) == pytest.approx(1.5 * sum(len(r[1].split()) for r in rows), rel=0.01)


def test_encoded_documents_decode_to_their_texts(spark, corpus):
    folder, rows = corpus
    out = pipeline.encode_documents(spark, frame(spark, [*rows[:20], (900, None, None, None)]), folder).collect()
    assert len(out) == 21 and all(r.intact and r.n_tokens * 4 == len(r.ids) for r in out)


def test_stages_take_empty_tables(spark, corpus):
    folder, _ = corpus
    for _, stage in pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0
