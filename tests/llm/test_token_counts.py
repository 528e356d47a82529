from tokenizers import Tokenizer

from lotwise.llm.texts import WordTokens
from lotwise.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer(documents, vocabulary, odd_texts):
    rows = count_tokens(documents([(i, t) for i, t in enumerate(odd_texts)] + [(None, None), (1, "a a")]), vocabulary).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = sorted([(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                       for i, t in enumerate(odd_texts)] + [(1, 3, 2), (-1, 0, 0)])
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    assert {r.over_limit for r in rows if r.doc_id == 7} == {True}
    assert count_tokens(documents([]), vocabulary).count() == 0


def test_a_full_cache_starts_anew(vocabulary):
    tokens, tokenizer = WordTokens(vocabulary, limit=3), Tokenizer.from_str(vocabulary)
    texts = [b"one two three", b"four five one", b"six seven eight nine ten"]
    found = [len(x) // 2 for x in tokens.encode(texts)]
    assert found == [len(tokenizer.encode(t.decode(), add_special_tokens=False).ids) for t in texts]
