"""Words, word-run fingerprints and tokens of whole texts, computed inside Arrow batches.

Texts are handled as UTF-8 bytes. Words are what stands between ASCII white
space, which is also how ``bytes.split`` cuts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

_STEP = np.uint64(0x9E3779B97F4A7C17)
# Punctuation that a word may end with and that is no part of a contraction or a special token.
_PUNCTUATION = b".,;:!?#$%&*"


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a multiply-xorshift hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbours, by doubling; empty if there are fewer."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total, done, block, size = None, 0, hashes, 1
    while True:
        if n & size:
            keep = len(hashes) - (done + size) + 1
            total = block[:keep] if total is None else total[:keep] * _power(size) + block[done:done + keep]
            done += size
        if done == n:
            return total
        keep = len(block) - size
        block, size = block[:keep] * _power(size) + block[size:size + keep], size * 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), n, 1 << 64))


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words, ignoring the case of A-Z.

    A text with fewer words has its whole sequence as one; without words it has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    return np.unique(mix(run_hashes(hashes, min(n, len(words))) + np.uint64(min(n, len(words)))))


def bytes_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


class WordTokens(dict):
    """Token ids of words, as bytes, looked up once per worker process.

    It serves tokenizers that never join text across white space and drop the
    white space itself, so that a text's ids are its words' ids in a row. Up to
    ``limit`` words are remembered; then it starts anew from ``frequent``, the
    words given at the start.
    """

    def __init__(self, vocabulary: str, frequent: dict[bytes, bytes] | None = None, limit: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if self._encode("a b, a") != self._encode("a") + self._encode("b,") + self._encode("a"):
            raise ValueError("this tokenizer's ids depend on white space; words can't be counted one by one")
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.frequent, self.limit = frequent or {}, limit
        self.model = self.tokenizer.model
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Plain words may skip the tokenizer's normalizer and splitter where those only lower-case and part punctuation.
        self.direct = all(self._encode(word + end) == self._letters(word.lower()) + self._encode(end)
                          for word in ("Word", "caf\u00e9s", "unquestionably") for end in (",", "...", "!?"))
        self.update(self.frequent)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _letters(self, word: str) -> list[int]:
        if not word.isascii():
            word = self.byte_letters.pre_tokenize_str(word)[0][0]
        return [token.id for token in self.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        stem = word.rstrip(_PUNCTUATION).lower() if self.direct else word
        if self.direct and stem and stem != word:
            # "Word," has the ids of "word" and of ",".
            text = stem.decode("utf-8", "replace")
            if _plain(text):
                end = word[len(stem):]
                found = self[word] = self[stem] + self[end] if end else self[stem]
                return found
        text = word.decode("utf-8", "replace")
        ids = self._letters(text) if self.direct and _plain(text) else self._encode(text)
        found = self[word] = np.array(ids, self.type).tobytes()
        return found

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The token ids of each text, as little-endian unsigned integers of ``type``."""
        for text in texts:
            yield b"".join(map(self.__getitem__, (text or b"").split()))


def _plain(text: str) -> bool:
    """Whether ``text`` is lower-case Latin letters only, which every Unicode version treats alike."""
    return text.isalpha() and text == text.lower() and max(text) < "\u0250"


_workers: dict[int, WordTokens] = {}


def worker_tokens(vocabulary: str, frequent: dict[bytes, bytes] | None = None) -> WordTokens:
    """This worker process's ``WordTokens``, kept from task to task."""
    key = hash((vocabulary, len(frequent or ())))
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordTokens(vocabulary, frequent)
    return _workers[key]


def release_tokens() -> None:
    """Give back the memory of this worker process's ``WordTokens``, before a task that needs none."""
    if _workers:
        _workers.clear()
        pa.default_memory_pool().release_unused()


def read_vocabulary(path: str) -> str:
    """A tokenizer's JSON description, read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    json.loads(text)
    return text
