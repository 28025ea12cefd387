"""Token ids of whole text columns, tokenizing each distinct word once per worker.

Holds for vocabularies whose tokens never span white space: a text's ids are
then the ids of its words in order.  Most words of a corpus are repeats, so a
worker keeps the ids of the words it has met, keyed by their 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hexagone.llm.hashing import text_bytes, word_bounds, word_hashes

MOST_WORDS = 2_000_000
"""Words a worker keeps; beyond that it starts afresh, which costs time only."""

RUN_RATIO = 4


class WordTokenizer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # Sorted runs of (key, place of the first id, number of ids), each much longer than the next.
        self.runs: list[tuple[np.ndarray, ...]] = []
        self.ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word's first id and how many it has; no ids where a word is new."""
        firsts, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for known, first, size in self.runs:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = np.flatnonzero(known[at] == keys)
            firsts[hit], sizes[hit] = first[at[hit]], size[at[hit]]
        return firsts, sizes

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Take up new words; their ``keys`` are in order."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.runs.append((keys, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes, sizes))
        self.ids = np.concatenate([self.ids, ids])
        while len(self.runs) > 1 and len(self.runs[-2][0]) < RUN_RATIO * len(self.runs[-1][0]):
            merged = [np.concatenate(x) for x in zip(self.runs.pop(), self.runs.pop())]
            order = np.argsort(merged[0], kind="stable")
            self.runs.append(tuple(x[order] for x in merged))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and where each row starts; NULL has none."""
        hashes, first_words = word_hashes(texts)
        keys, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(self._find(keys)[1] == 0)
        if len(new):
            if sum(len(x[0]) for x in self.runs) + len(new) > MOST_WORDS:
                self._forget()
                new = np.arange(len(keys))
            data, rows = text_bytes(texts)
            starts, ends = word_bounds(data, rows)
            raw = data.tobytes()
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        firsts, sizes = (x[which] for x in self._find(keys))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        return self.ids[np.repeat(firsts, sizes) + within], bounds[first_words]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary file."""
    return WordTokenizer(path)
