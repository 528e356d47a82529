import random

import numpy as np

from lotwise.llm.repeats import common_runs, drop_repeats, repeated_passages, without_words


def repeated_words(rows, least):
    """Per document, the words inside runs of ``least`` words that another document has too."""
    owners = {}
    split = [(i, (text or "").split()) for i, text in rows if i is not None]
    for i, words in split:
        for at in range(len(words) - least + 1):
            owners.setdefault(tuple(words[at:at + least]), set()).add(i)
    found = {}
    for i, words in split:
        for at in range(len(words) - least + 1):
            if len(owners[tuple(words[at:at + least])]) > 1:
                found.setdefault(i, set()).update(range(at, at + least))
    return found


def planted(rng):
    """Invented documents, a third of them with passages of 45 to 80 words copied from others."""
    rows = []
    for i in range(150):
        words = [str(rng.randrange(10 ** 5)) for _ in range(rng.randrange(1, 300))]
        if rows and rng.random() < 0.5:
            source = (rng.choice(rows)[1] or "").split()
            size = rng.randrange(45, 80)
            at = rng.randrange(len(source))
            place = rng.randrange(len(words))
            words[place:place] = source[at:at + size]
        rows.append((i, " ".join(words)))
    return rows


def test_finds_all_repeats_and_nothing_else(spark):
    rng = random.Random(4)
    rows = planted(rng)
    rows += [(200, rows[5][1]), (201, rows[5][1]), (300, None), (301, ""), (302, "x " * 500), (None, rows[5][1])]
    rows += [(400 + i, " ".join(map(str, range(50 + i % 2)))) for i in range(6)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(frame, min_words=50).collect()
    covered = {}
    for r in found:
        assert r.kept == (r.first_doc_id == r.doc_id) and r.end - r.start >= 50
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    expected = repeated_words(rows, 50)
    assert set(covered) == set(expected)
    for r in found:
        assert covered[r.doc_id] <= expected[r.doc_id]
    left = {r.doc_id: r.text for r in drop_repeats(frame).collect()}
    assert not repeated_words(left.items(), 50)
    assert all(left[i] == t for i, t in rows if i not in expected)
    # Whatever was repeated still stands in some document.
    before, after = ({w for _, t in r for w in (t or "").split()} for r in (rows, left.items()))
    assert before == after


def test_shorter_match_in_the_first_document_hides_nothing(spark):
    # Invented passages of two documents each; a third with a smaller id has only their first or last 48 words.
    rng = random.Random(9)
    word = lambda: str(rng.randrange(10 ** 9))
    rows, passages = [], {}
    for trial in range(80):
        size = 50 + trial % 4
        passage = [word() for _ in range(size)]
        part = passage[:48] if trial % 3 else passage[-48:]
        for i, middle in enumerate((part, passage, passage)):
            text = [word() for _ in range(rng.randrange(60))] + middle + [word() for _ in range(rng.randrange(60))]
            rows.append((10 * trial + i, " ".join(text)))
        passages[10 * trial + 2] = size
    found = {r.doc_id: r.end - r.start for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() if not r.kept}
    assert found == passages


def test_blank_leftovers_are_dropped(spark):
    passage = " ".join(map(str, range(60)))
    left = drop_repeats(spark.createDataFrame([(1, passage), (2, f"\n{passage}\n\t"), (3, "")], "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_common_runs_at_a_shift():
    left, right = np.array([9, 1, 2, 3, 8, 4, 5]), np.array([0, 0, 1, 2, 3, 7, 4, 5])
    assert common_runs(left, right, 1, 2) == [(1, 3), (5, 2)]
    assert common_runs(left, right, 40, 1) == common_runs(left, right, -40, 1) == []


def test_cutting_words_keeps_the_rest():
    assert without_words(b"  a b\n\nc d ", [(1, 3)]) == b"  a d "
    assert without_words(b"a b c", [(0, 2), (1, 3)]) == b""


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(frame).count() == drop_repeats(frame).count() == 0


def test_texts_are_cut_once(spark, capsys):
    passage = " ".join(map(str, range(60)))
    drop_repeats(spark.createDataFrame([(1, passage), (2, f"{passage} end")], "doc_id long, text string")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
