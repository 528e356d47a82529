"""Every stage of the corpus pipeline on made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, content string, size long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents of two sources, trusted for the most part, and the folder of their labels."""
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(80), "en", "ab"[i % 2]) for i in range(120)]
    rows += [(120, rows[7][1], "en", "a"), (7, rows[7][1], "en", "b"), (None, text(30), None, None), (None, "#%$ " * 300, "en", "a"),
             (121, None, "en", "a"), (122, "", "en", "a"), (123, " \n\t", "en", "b"), (124, "\n" + rows[9][1] + " and more", "en", "b")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame([(*r, len(r[1] or ""), "kept as it is", 5) for r in rows], SHAPE), folder


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_take_empty_tables(spark, corpus, stage):
    docs, folder = corpus
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert {(r.content, r.size) for r in found.select("content", "size").distinct().collect()} == {("kept as it is", 5)}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_junk_goes_whatever_its_id(spark, corpus):
    docs, folder = corpus
    left = pipeline.drop_junk(spark, docs, folder).collect()
    assert len(left) == docs.count() - 1 and not any((r.text or "").startswith("#%$") for r in left)


def test_one_copy_and_one_passage_stay(spark, corpus):
    docs, folder = corpus
    apart = pipeline.drop_near_copies(spark, docs, folder)
    ids = [r.doc_id for r in apart.collect()]
    assert 120 not in ids and 124 not in ids and {121, 122, 123} <= set(ids) and ids.count(None) == 2
    texts = {r.doc_id: r.text for r in pipeline.drop_repeated_passages(spark, docs, folder).collect() if r.doc_id is not None}
    assert texts[124] == "\nand more" and 120 not in texts and texts[121] is None


def test_mixed_texts_have_the_words_taken(spark, corpus):
    docs, folder = corpus
    # White space of all kinds before, between and after the words.
    rows = [(i, f"\n\t{'one  two' if i % 2 else 'three'}\n four\tfive ", "en", "ab"[i % 3 > 0], 0, "", 0) for i in range(40)]
    mixed = pipeline.mix_sources(spark, spark.createDataFrame(rows, SHAPE), folder).collect()
    whole = {r[0]: r[1] for r in rows}
    taken = {}
    for r in mixed:
        assert whole[r.doc_id].startswith(r.text.rstrip()) and r.text.split() and r.n_chars == len(r.text)
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(r.text.split())
    sized = spark.createDataFrame([(r[0], r[3], len(r[1].split())) for r in rows], "doc_id long, source string, size long")
    expected = {r.doc_id: r.taken for r in pipeline.mixing.mix_sources(sized, pipeline.SOURCE_WEIGHTS).collect() if r.taken}
    assert taken == expected
