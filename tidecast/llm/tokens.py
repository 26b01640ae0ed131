"""Token ids of many texts at once with a public byte-level BPE vocabulary.

A piece of text that starts at white space is tokenized the same wherever it stands,
so each batch encodes its distinct words once and looks the others up by hash.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

from tidecast.llm.words import Texts, span_hashes

VOCABULARY = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts by distinct word; special tokens count where their strings occur."""

    def __init__(self, vocabulary: str) -> None:
        stored = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain}  # other bytes are written from U+0100 on
        byte |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._blank = tiktoken.Encoding("blank", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self._bytes[i] = len(token)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) and the index of each text's first id, with a closing total."""
        start = _piece_starts(texts)
        end = np.append(start[1:], len(texts.data))
        keys = span_hashes(texts, start, end, lower=False)
        _, place, which = np.unique(keys, return_index=True, return_inverse=True)
        ids, first = self._distinct(texts.data, start[place], end[place])
        count = np.diff(first)[which]
        total = np.concatenate([[0], np.cumsum(count)])
        flat = np.repeat(first[:-1][which] - total[:-1], count) + np.arange(total[-1])
        return ids[flat], total[np.searchsorted(start, texts.bounds)]

    def _encode(self, text: str) -> list[int]:
        """Ids of one text. The pattern can't match very long white space, so that is cut out:
        all of it but its last character, which may open a word, is one part of its own."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._bpe.encode(text[at:run.start()], allowed_special="all")
            ids += self._blank.encode(text[run.start():end])
            at = end
        return ids + self._bpe.encode(text[at:], allowed_special="all")

    def _distinct(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces in order. Pieces between white space and a word's end are
        encoded as one text and cut apart by their byte lengths, the others one by one."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        joins = _WHITE[data[start]] & ~_WHITE[data[end - 1]] & (data[end - 1] < 0x80)
        raw = data.tobytes()
        counts, parts = np.zeros(len(start), np.int64), []
        joined = np.flatnonzero(joins)
        if len(joined):
            text = b"".join([raw[a:b] for a, b in zip(start[joined].tolist(), end[joined].tolist())])
            ids = np.array(self._encode(text.decode()), dtype=np.uint32)
            edges = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(end[joined] - start[joined])) + 1
            counts[joined] = np.diff(edges, prepend=0)
            parts.append(ids)
        single = np.flatnonzero(~joins)
        alone = [self._encode(raw[a:b].decode())
                 for a, b in zip(start[single].tolist(), end[single].tolist())]
        counts[single] = [len(x) for x in alone]
        parts.append(np.array([i for x in alone for i in x], dtype=np.uint32))
        order = np.concatenate([joined, single])
        begin = np.zeros(len(start), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        first = np.concatenate([[0], np.cumsum(counts)])
        flat = np.repeat(begin - first[:-1], counts) + np.arange(first[-1])
        return np.concatenate(parts)[flat], first


_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _piece_starts(texts: Texts) -> np.ndarray:
    """Starts of texts, and of white space after anything that can't be white space itself.

    White space outside ASCII has C2 as its second-last or E1, E2 or E3 as its
    third-last byte; after such a character the text isn't cut.
    """
    data = texts.data
    cut = _WHITE[data]
    cut[1:] &= ~_WHITE[data[:-1]]
    cut[2:] &= data[:-2] != 0xC2
    lead = data[:-3]
    cut[3:] &= (lead < 0xE1) | (lead > 0xE3)
    cut[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per vocabulary and worker process."""
    return Encoder(vocabulary)
