"""Token ids of whole texts, with each distinct word encoded once per process.

A byte-level BPE tokenizer never joins text across a space that a letter or digit
follows. Texts are cut there; pieces are looked up by hash and only new ones encoded.
The ids are exactly those that the ``tokenizers`` library gives for each text as a whole.
New pieces go through ``tiktoken``, which reads the same vocabulary in a third of the time.
Tokens added to the vocabulary, such as ``<|endoftext|>``, are pieces of their own.
"""

from __future__ import annotations

import json
import os
import re
from itertools import repeat
from pathlib import Path

import numpy as np
import tiktoken

from gridpulse.llm.text import BYTE_CODES, Block, positions, prefix_sums, span_hashes

STARTS_WORD = np.zeros(256, bool)
STARTS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), 0xC3]] = True  # 0xC3: Latin letters with accents
MAX_HELD = 1_000_000
END_ID = 1

# How a byte-level vocabulary cuts text into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, Encoder] = {}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Tokens that stand for their whole text wherever it occurs, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary as bytes with their ids, which rise in the order of merges.

    Its file writes bytes that aren't printable as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab, added = json.loads(tokenizer_json)["model"]["vocab"], added_tokens(tokenizer_json)
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in added}


class Encoder:
    """Ids of pieces of text seen so far, in one array; forgets them all beyond a bound."""

    def __init__(self, tokenizer_json: str) -> None:
        ranks, added = merge_ranks(tokenizer_json), added_tokens(tokenizer_json)
        self.model = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = sorted((t.encode() for t in added), key=len, reverse=True)
        widths = {i: len(t) for t, i in ranks.items()} | {i: len(t.encode()) for t, i in added.items()}
        self.widths = np.zeros(max(widths) + 1, np.int64)
        self.widths[list(widths)] = list(widths.values())
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first = np.zeros(1 << 18, np.int64)

    def learn(self, hashes: np.ndarray, text: bytes, ends: np.ndarray) -> None:
        """Encode pieces that stand one after another in ``text``."""
        ids = self.model.encode_to_numpy(text.decode(), allowed_special="all")
        counts = np.searchsorted(np.cumsum(self.widths[ids]), ends, "right")
        n = len(self.places)
        start = self.first[n]
        while start + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(ends) + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        self.ids[start : start + len(ids)] = ids
        self.first[n + 1 : n + 1 + len(ends)] = start + counts
        self.places.update(zip(hashes.tolist(), range(n, n + len(ends)), strict=True))

    def added_spans(self, block: Block) -> tuple[list[int], list[int]]:
        """Starts and ends of the added tokens in a block; none reaches from one text into the next."""
        raw = block.data.tobytes()
        if not any(t in raw for t in self.added):
            return [], []
        token = re.compile(b"|".join(map(re.escape, self.added)))
        texts = zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)
        spans = [m.span() for start, end in texts for m in token.finditer(raw, start, end)]
        return [s for s, _ in spans], [e for _, e in spans if e < len(raw)]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and each text's count."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(block.offsets) - 1, np.int64)
        opens = np.zeros(len(data), bool)
        opens[:-1] = (data[:-1] == 32) & STARTS_WORD[data[1:]]
        opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        for edges in self.added_spans(block):
            opens[edges] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        hashes, sample, inverse = np.unique(
            span_hashes(prefix_sums(BYTE_CODES[data]), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.places) + len(hashes) > MAX_HELD:
            self.forget()
        places = np.fromiter(map(self.places.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(places < 0)
        if len(new):
            first, last = starts[sample[new]], ends[sample[new]]
            # A text's first piece could join what stands before it, so it is encoded alone.
            apart = (data[first] != 32) | ~STARTS_WORD[data[np.minimum(first + 1, len(data) - 1)]]
            for i in np.flatnonzero(apart):
                places[new[i]] = len(self.places)
                self.learn(hashes[new[i : i + 1]], data[first[i] : last[i]].tobytes(), last[i : i + 1] - first[i])
            new, first, last = new[~apart], first[~apart], last[~apart]
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            self.learn(hashes[new], data[positions(first, last - first)].tobytes(), np.cumsum(last - first))
        at = places[inverse]
        counts = self.first[at + 1] - self.first[at]
        total = np.append(0, np.cumsum(counts))[np.searchsorted(starts, block.offsets)]
        return self.ids[positions(self.first[at], counts)], np.diff(total)


def encoder(tokenizer_json: str) -> Encoder:
    """This process's encoder for a tokenizer; tasks that follow one another share it."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def with_ends(ids: np.ndarray, counts: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the counts with it."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def read_tokenizer(path: str | None = None) -> str:
    """A ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()
