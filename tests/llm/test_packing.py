"""Packing is checked as a round trip: pieces in order give back every document's tokens."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lotwise.llm.packing import filling_order, pack_documents

def test_pieces_rebuild_documents_and_fill_windows(documents, vocabulary, odd_texts):
    docs = documents([(i, t) for i, t in enumerate(odd_texts)] + [(None, "no key"), (3, "again")])
    pieces = pack_documents(docs, vocabulary, shard_bytes=20_000).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, p.doc_tokens, ids.tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(odd_texts):
        if i == 3:
            continue
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for part in sorted(by_doc[i]) for x in part[2]] == expected
        assert {part[1] for part in by_doc[i]} == {len(expected)}
    assert by_doc[None] and sum(len(part[2]) for part in by_doc[3]) == 3
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_related_documents_share_a_window():
    topics = [1000 * t + np.arange(10) for t in (1, 2, 3, 4) for _ in (0, 1)]
    mixed = [topics[i] for i in (0, 2, 4, 6, 1, 3, 5, 7)]
    order = filling_order(np.concatenate(mixed), np.cumsum([10] * 8), 20)
    assert {frozenset(int(x) for x in order[i:i + 2]) for i in range(0, 8, 2)} == {
        frozenset((i, i + 4)) for i in range(4)}


def test_empty_table(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary).count() == 0
