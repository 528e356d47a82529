import random
from math import exp, log

import numpy as np
import pytest

from lotwise.llm import perplexity
from lotwise.llm.perplexity import FIRST_WORD, RARE_WORDS, START, WordIds, classify_quality, log_probabilities, train

WORDS = [b"the", b"cat", b"sat", b"on", b"mat"]


def by_hand(texts, text):
    """Interpolated modified Kneser-Ney from its definition, word by word."""
    ids = WordIds(WORDS)
    triples = {}
    for t in texts:
        s = ids.sequence(t.encode()).tolist()
        for g in zip(s, s[1:], s[2:]):
            triples[g] = triples.get(g, 0) + 1
    pairs, singles = {}, {}
    for g in triples:
        pairs[g[1:]] = pairs.get(g[1:], 0) + 1
    for g in pairs:
        singles[g[1:]] = singles.get(g[1:], 0) + 1

    def cuts(counts):
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        if not all(n[:3]):
            return [0.5, 1.0, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]

    total, size = sum(singles.values()), FIRST_WORD + len(WORDS)
    shares = [max(singles.get((i,), 0) - 0.75, 0) / total for i in range(size)]

    def chance(gram):
        if len(gram) == 1:
            return shares[gram[0]] + (1 - sum(shares)) / size
        counts = triples if len(gram) == 3 else pairs
        d = cuts(counts)
        after = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        cut = lambda c: d[min(c, 3) - 1] if c else 0
        all_of = sum(after.values())
        own = after.get(gram, 0)
        return (own - cut(own)) / all_of + sum(map(cut, after.values())) / all_of * chance(gram[1:])

    s = ids.sequence(text.encode()).tolist()
    return sum(log(chance(g)) - log(RARE_WORDS) * (START < g[2] - 1 < FIRST_WORD - 1) for g in zip(s, s[1:], s[2:]))


@pytest.mark.parametrize("frequent", [131072, 7])
def test_sum_of_corrections_is_the_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT_NGRAMS", frequent)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "the", "cat", "sat", "on", "mat", "Dog", "x1"]) for _ in range(12)) for _ in range(40)]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"), WORDS)
    asked = ["the cat sat on the mat", "mat mat mat", "Dog x1 &&& the", texts[0], ""]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(asked)] + [(9, None, None)], "doc_id long, text string, row long")
    found = {r.doc_id: r.log_probability for r in log_probabilities(rows, WORDS, *model).collect()}
    for i, text in enumerate(asked):
        assert found[i] == pytest.approx(by_hand(texts, text), rel=1e-9)
    assert found[9] == found[4]


def test_large_vocabulary_is_not_held_word_by_word():
    words = [b"word%d" % i for i in range(1_000)]
    ids = WordIds(words, limit=10)
    for i in range(0, 1_000, 7):
        assert ids.sequence(b"word%d seldom%d" % (i, i)).tolist()[2:4] == [FIRST_WORD + i, perplexity.shape(b"seldom%d" % i)]
        assert len(ids) <= 10


def test_every_repeated_word_of_trusted_text_is_known(spark):
    known = [f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(3_000)]
    texts = [(" ".join(known),)] * perplexity.LEAST_USES + [("seldom",)]
    assert sorted(perplexity.frequent_words(spark.createDataFrame(texts, "text string"))) == sorted(w.encode() for w in known)


def test_junk_goes_and_clean_text_stays(documents, spark):
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in", "is", "that"]
    # Invented prose, and the same with the signs and repeats of junk pages.
    clean = lambda n: " ".join(rng.choice(common) if rng.random() < .5 else "".join(rng.choices("abcdef", k=7)) for _ in range(n))
    rows = [(i, clean(rng.randrange(40, 300)), "en" if i % 2 else "fr", "a") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "&&&" for w in clean(80).split()), "en", "a") for i in range(20)]
    rows += [(2000 + i, "abcfedd " * 80, "xx", "a") for i in range(5)]
    rows += [(3000, None, "en", "a"), (3001, "", None, None), (None, clean(50), None, "a"), (3002, clean(3), "en", "a"), (1, "a b", "en", "a")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)] + [(i, 1, None) for i in range(1, 400, 4)]
                                   + [(None, 1, 0), (5, None, None), (1001, 0, 0)], "doc_id long, quality int, toxic int")
    found = classify_quality(documents(rows), labels).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {i for i, *_ in rows if i and 1000 <= i < 3000}
    assert all((r.perplexity is None) == (r.words == 0) for r in found)
    none = classify_quality(documents(rows[:5]), labels.limit(0)).collect()
    assert len(none) == 5 and all(r.kept for r in none)
    assert classify_quality(documents([]), labels).count() == 0
