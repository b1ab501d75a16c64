"""Token ids of whole texts, encoding each distinct word once.

Suits tokenizers that never join characters across ASCII white space and drop
that white space, as word-level BPE with word ends does: the ids of a text are
then the ids of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tapline.llm.words import TextSlice, expand, hash_spans, slices, word_spans

#: Distinct words remembered by a worker before it starts afresh.
REMEMBERED_WORDS = 4_000_000
_WORDS_AT_ONCE = 200
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?#$%&*\")", np.uint8))
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_encoders: dict[str, WordEncoder] = {}


def _pieces(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Word spans, with up to three closing punctuation marks after a letter or digit split off.

    Tokens never span that place, and far fewer distinct pieces remain.
    """
    start, end = word_spans(part)
    data, cut = part.data, end.copy()
    for _ in range(3):
        cut -= (cut > start) & _CLOSING[data[cut - 1]]
    split = (cut > start) & (cut < end)
    split[split] = _ALNUM[data[cut[split] - 1]]
    first = np.concatenate([start, cut[split]])
    order = np.argsort(first, kind="stable")
    return first[order], np.concatenate([np.where(split, cut, end), end[split]])[order]


class WordEncoder:
    """Encodes slices of texts; known words are looked up by their 64-bit hash."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer  # only needed where texts are encoded

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    @classmethod
    def shared(cls, tokenizer_file: str) -> WordEncoder:
        """One encoder per worker process and file."""
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = cls(tokenizer_file)
        return _encoders[tokenizer_file]

    def _forget(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, counts = [], []
        for a in range(0, len(texts), _WORDS_AT_ONCE):
            some = texts[a: a + _WORDS_AT_ONCE]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            after = np.cumsum([len(x) + 1 for x in some])
            word = np.searchsorted(after, np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0], side="right")
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(np.bincount(word, minlength=len(some)))
        new, count = np.concatenate(ids), np.concatenate(counts)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(new), np.uint32)])
        self.ids[self.used: self.used + len(new)] = new
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.length = np.insert(self.length, at, count)
        self.used += len(new)

    def encode(self, part: TextSlice, with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows, first id of each row and the end); without ids, only the second is filled."""
        found = hash_spans(part, *_pieces(part))
        distinct, example, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            data = part.data.tobytes()
            spans = zip(found.start[example[new]].tolist(), found.end[example[new]].tolist(), strict=True)
            self._learn(distinct[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        length = self.length[at][which]
        sums = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[expand(self.first[at][which], length)] if with_ids else np.zeros(0, np.uint32)
        return ids, sums[found.first]


def encoded(column: pa.Array, tokenizer_file: str, with_ids: bool = True) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
    """Slices of a text column with their ids and each row's first id."""
    encoder = WordEncoder.shared(tokenizer_file)
    for part in slices(column):
        yield part, *encoder.encode(part, with_ids)
