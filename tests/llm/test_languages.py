import random

import numpy as np
import pytest

from lotwise.llm import languages
from lotwise.llm.languages import LONGEST_PHRASE, PIECE, Parser, automaton, identify, symbols


def phrases_by_hand(text, sample):
    """Cut each piece of ``text`` into the longest phrases that stand in ``sample``."""
    count = 0
    for piece in (text[i:i + PIECE] for i in range(0, len(text), PIECE)):
        at = 0
        while at < len(piece):
            n = 1
            while n < LONGEST_PHRASE and at + n < len(piece) and piece[at:at + n + 1] in sample:
                n += 1
            at, count = at + n, count + 1
    return count


def parser_of(sample):
    sources, found, targets, states = automaton(sample)
    return Parser.build({"size": len(sample), "states": states, "sources": sources.astype(np.int32).tobytes(), "symbols": found.tobytes(),
                         "targets": targets.astype(np.int32).tobytes()})


def test_phrases_are_the_longest_in_the_sample():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aabcd") for _ in range(rng.randint(1, 6)))
    sample, _ = symbols([" ".join(word() for _ in range(300)).encode()])
    texts = [" ".join(word() for _ in range(n)).encode() for n in (0, 1, 2, 40, 700)] + [None, b"zzz q", bytes(sample[50:120])]
    whole, lengths = symbols(texts)
    columns, active, owner = languages._pieces(whole, lengths)
    found = np.bincount(owner, parser_of(sample.tobytes()).phrases(columns, active), len(texts))
    parts = np.split(whole, np.cumsum(lengths)[:-1])
    assert found.tolist() == [phrases_by_hand(p.tobytes(), sample.tobytes()) for p in parts]


def test_symbols_keep_texts_apart():
    text, lengths = symbols([b"ab, 12 c", None, b"", b"  d"])
    assert text.tobytes() == b"ab c d " and lengths.tolist() == [5, 0, 0, 2]


@pytest.fixture(scope="module")
def speakers():
    """Made-up languages, each with its own syllables."""
    rng = random.Random(1)
    syllables = {"aa": "ka lo mi tu ren sa".split(), "bb": "sch wer ei nung ka be".split(), "cc": "жа ри ст ов".split()}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4)))
    return lambda lang, n: " ".join(word(lang) for _ in range(n)).capitalize() + "."


def test_held_out_texts_get_their_language(spark, speakers):
    known = [(speakers(lang, 30), lang) for lang in ("aa", "bb", "cc") for _ in range(60)]
    asked = [(i, speakers(("aa", "bb", "cc")[i % 3], 1 + i % 50)) for i in range(300)]
    found = identify(spark.createDataFrame(asked, "doc_id long, text string"), spark.createDataFrame(known, "text string, lang string")).collect()
    assert len(found) == 300 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang_pred == ("aa", "bb", "cc")[r.doc_id % 3] for r in found]) > 0.97


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    found = identify(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 != 0").select("text", "lang"))
    right = found.join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_odd_rows(spark, speakers, odd_texts):
    known = [(speakers("aa", 50), "aa"), (None, "aa"), (speakers("bb", 50), None), ("", "bb"), (speakers("bb", 50), "bb"), ("12 !", "dd")]
    labelled = spark.createDataFrame(known, "text string, lang string")
    asked = [(i, t, "x") for i, t in enumerate(odd_texts)] + [(None, speakers("bb", 5), "x"), (7, speakers("aa", 5), "y"), (7, "12.5 !!", None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, lang_pred string")
    found = identify(docs, labelled).collect()
    assert len(found) == len(asked)
    silent = [i for i, t in enumerate(odd_texts) if not any(c.isalpha() for c in t or "")]
    assert {r.doc_id for r in found if r.lang_pred == "und" and r.score == 0} == {*silent, 7}
    assert [r.lang_pred for r in found if r.doc_id is None] == ["bb"]
    assert {r.lang_pred for r in identify(docs, labelled.limit(0)).collect()} == {"und"}
    assert {r.score for r in identify(docs.where("doc_id = 0"), labelled.where("lang = 'aa'")).collect()} == {1.0}
    assert identify(docs.limit(0), labelled).count() == 0
