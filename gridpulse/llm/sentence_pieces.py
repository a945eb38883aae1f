"""SentencePiece BPE encoding that keeps each piece's place in the source, and decoding.

A model first normalises text: at each place the longest entry of its compiled character
map that fits is replaced. Every normalised byte remembers the source offset it came
from, so each piece of the result can be given as a span of the original bytes. The
library then joins neighbouring symbols, the best scored pair first.

No piece spans the border between a word and the spaces after it. Texts are cut there,
and each distinct segment is normalised and encoded once per process.

Null texts have no ids. Rows keep their order, repeated rows are encoded like any other,
and other columns than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import BYTE_CODES, Block, blocks, mix, positions, prefix_sums, span_hashes

MARK = "▁"  # stands for a space in pieces
MARK_BYTES = MARK.encode()
FIRST, LAST = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
MAX_SEGMENTS, MAX_IDS = 1_000_000, 1 << 24
ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"

_encoders: dict[int, PieceEncoder] = {}


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """All entries of a compiled character map, a double-array trie before its zero-ended values.

    A unit of the trie holds the label that leads to it (8 bits), if it has a value
    (bit 8), and the distance to its children (from bit 10, in steps of 256 if bit 9 is set).
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    values = compiled[4 + size :]

    def children(unit: np.ndarray, place: np.ndarray) -> np.ndarray:
        return place ^ ((unit >> 10) << ((unit & 512) >> 6))

    found: dict[bytes, bytes] = {}
    labels = np.arange(1, 256)
    keys, places = [b""], children(units[:1], np.zeros(1, np.int64))
    while keys:
        nexts = places[:, None] ^ labels
        held = np.where(nexts < len(units), units[np.minimum(nexts, len(units) - 1)], -1)
        parents, which = np.nonzero((held & (1 << 31 | 255)) == labels)
        keys = [keys[i] + bytes([label]) for i, label in zip(parents.tolist(), labels[which].tolist(), strict=True)]
        unit = held[parents, which]
        places = children(unit, nexts[parents, which])
        for i in np.flatnonzero(unit >> 8 & 1).tolist():
            first = int(units[places[i]] & (1 << 31) - 1)
            found[keys[i]] = values[first : values.index(0, first)]
    return found


class PieceEncoder:
    """A model's encoder and decoder, with the segments that it has seen so far."""

    def __init__(self, model: bytes) -> None:
        proto = schema.ModelProto.FromString(model)
        kinds, spec = schema.ModelProto.SentencePiece, proto.normalizer_spec
        known = {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
        is_bpe = proto.trainer_spec.model_type == schema.TrainerSpec.BPE and proto.trainer_spec.byte_fallback
        if not is_bpe or not {p.type for p in proto.pieces} <= known:
            raise ValueError("only BPE models with byte fallback and no user-defined pieces are supported")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.prefix, self.strip = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.rules = read_character_map(spec.precompiled_charsmap)
        self.longest: dict[int, int] = {}
        for key in self.rules:
            self.longest[key[0]] = max(self.longest.get(key[0], 0), len(key))

        # Bytes after which a text may be cut if a space follows.
        self.closes = np.ones(256, bool)
        self.closes[[32, MARK_BYTES[-1]]] = False
        self.closes[[k[-1] for k, v in self.rules.items() if v.endswith((b" ", MARK_BYTES)) or not v]] = False
        joined = any(a != MARK and b == MARK for p in normal for a, b in zip(p, p[1:], strict=False))
        if joined or any(b" " in key[1:] for key in self.rules):
            self.closes[:] = False

        surfaces = [b""] * len(proto.pieces)
        for piece, i in normal.items():
            surfaces[i] = piece.replace(MARK, " ").encode()
        for byte, i in byte_ids.items():
            surfaces[i] = bytes([byte])
        surfaces[unknown_id] = proto.trainer_spec.unk_surface.encode()
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.widths = np.array([len(s) for s in surfaces])
        self.firsts = np.cumsum(self.widths) - self.widths
        self.marked = np.zeros(len(surfaces), bool)
        self.marked[[i for p, i in normal.items() if p.startswith(MARK)]] = True
        self.silent = np.array([p.type == kinds.CONTROL for p in proto.pieces])

        # The library only joins symbols: it gets text that is normalised already.
        self.normal_widths = np.ones(len(surfaces), np.int64)
        self.normal_widths[list(normal.values())] = [len(p.encode()) for p in normal]
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.merges = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.held = np.zeros((3, 1 << 16), np.int32)  # ids, starts and ends of all segments
        self.first = np.zeros(1 << 16, np.int64)

    def replaced(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Width of the longest entry of the character map at ``at``, and what replaces it."""
        for width in range(min(self.longest.get(text[at], 0), len(text) - at), 0, -1):
            if (value := self.rules.get(text[at : at + width])) is not None:
                return width, value
        lead = text[at]
        width = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return width, text[at : at + width]

    def normalise(self, text: bytes, is_first: bool = True, is_last: bool = True) -> tuple[str, list[int]]:
        """The normalised text, and the source offset of each of its characters and of its end."""
        out: list[str] = []
        source: list[int] = []
        at, after_space = 0, self.strip and is_first
        while at < len(text):
            width, value = self.replaced(text, at)
            if after_space:
                value = value.lstrip(b" ")
            if value:
                if is_first and self.prefix and not out:
                    out.append(MARK)
                    source.append(at)
                chars = value.decode().replace(" ", MARK)
                out.append(chars)
                source.extend(repeat(at, len(chars)))
                after_space = self.strip and value.endswith(b" ")
            at += width
        if is_first and self.prefix and text and not out and not self.strip:
            out.append(MARK)
            source.append(0)
        joined = "".join(out)
        if self.strip and is_last:
            left = joined.rstrip(MARK)
            at = source[len(left)] if len(left) < len(joined) else at
            joined = left
            del source[len(left) :]
        return joined, [*source, at]

    def aligned(self, raw: bytes, spans: np.ndarray, is_first: np.ndarray, is_last: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalised segments, the source offset of each of their bytes, and that of each segment's end."""
        rows = zip(spans.tolist(), is_first.tolist(), is_last.tolist(), strict=True)
        if self.rules or self.strip:
            found = [self.normalise(raw[a:b], first, last) for (a, b), first, last in rows]
            offsets = [i for text, source in found for c, i in zip(text, source, strict=False) for _ in c.encode()]
            return [text for text, _ in found], np.array(offsets, np.int64), np.array([source[-1] for _, source in found])
        # Without a character map only spaces change.
        texts = [(" " if first and self.prefix else "") + raw[a:b].decode() for (a, b), first, _ in rows]
        widths = spans[:, 1] - spans[:, 0]
        data = np.frombuffer(raw, np.uint8)[positions(spans[:, 0], widths)]
        heads = np.cumsum(widths) - widths
        place = np.arange(len(data)) - np.repeat(heads, widths)
        source = np.maximum.accumulate(np.where(data & 0xC0 == 0x80, 0, np.arange(len(data))))
        times = np.where(data == 32, len(MARK_BYTES), 1)
        times[heads] += is_first * self.prefix * len(MARK_BYTES)
        return [t.replace(" ", MARK) for t in texts], np.repeat(place[source], times), widths

    def learn(self, block: Block, keys: np.ndarray, spans: np.ndarray, is_first: np.ndarray, is_last: np.ndarray) -> None:
        """Encode new segments. A character without a piece becomes its bytes; the last has its span."""
        texts, source, finals = self.aligned(block.data.tobytes(), spans, is_first, is_last)
        pieces = self.merges.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter(chain.from_iterable(pieces), np.int32, int(counts.sum()))
        widths = self.normal_widths[ids]
        starts = source[np.cumsum(widths) - widths]
        ends = np.append(starts[1:], 0)
        ends[np.cumsum(counts)[counts > 0] - 1] = finals[counts > 0]
        n, used = len(self.places), int(self.first[len(self.places)])
        while used + len(ids) > self.held.shape[1]:
            self.held = np.concatenate([self.held, np.zeros_like(self.held)], axis=1)
        while n + len(keys) + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        self.held[:, used : used + len(ids)] = ids, starts, ends
        self.first[n + 1 : n + 1 + len(keys)] = used + np.cumsum(counts)
        self.places.update(zip(keys.tolist(), range(n, n + len(keys)), strict=True))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, starts and ends of the pieces of all texts of a block, and each text's count."""
        data, offsets = block.data, block.offsets
        if not len(data):
            none = np.zeros(0, np.int32)
            return none, none, none, np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 32) & self.closes[data[:-1]]
        filled = np.diff(offsets) > 0
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        is_first, is_last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        is_first[np.searchsorted(starts, offsets[:-1][filled])] = True
        is_last[np.searchsorted(ends, offsets[1:][filled])] = self.strip
        keys = span_hashes(prefix_sums(BYTE_CODES[data]), starts, ends)
        keys = mix(keys + is_first * FIRST + is_last * LAST)
        unique, sample, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.places) + len(unique) > MAX_SEGMENTS or self.first[len(self.places)] > MAX_IDS:
            self.forget()
        places = np.fromiter(map(self.places.get, unique.tolist(), repeat(-1)), np.int64, len(unique))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            at = sample[new]
            self.learn(block, unique[new], np.stack([starts[at], ends[at]], axis=1), is_first[at], is_last[at])
        at = places[inverse]
        counts = self.first[at + 1] - self.first[at]
        ids, first, last = self.held[:, positions(self.first[at], counts)]
        texts = np.searchsorted(offsets, starts, "right") - 1
        shift = np.repeat((starts - offsets[texts]).astype(np.int32), counts)
        total = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
        return ids, first + shift, last + shift, np.diff(total)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of consecutive lists of ids."""
        owners = np.repeat(np.arange(len(counts)), counts)
        heard = ~self.silent[ids]
        ids, owners = ids[heard], owners[heard]
        widths, firsts = self.widths[ids], self.firsts[ids]
        # The space before a text's first word isn't part of the text.
        heads = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])[: len(owners)])
        heads = heads[self.marked[ids[heads]] & (self.prefix or self.strip)]
        widths[heads] -= 1
        firsts[heads] += 1
        data = self.surfaces[positions(firsts, widths)]
        sizes = np.bincount(owners, widths, len(counts)).astype(np.int64)
        ends = np.append(0, np.cumsum(sizes))
        raw = data.tobytes()
        try:
            raw.decode()
        except UnicodeDecodeError:  # bytes that form no character
            spans = zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
            return pa.array([raw[a:b].decode(errors="replace-each-byte") for a, b in spans], pa.string())
        return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw))


codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))


def encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model; tasks that follow one another share it."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, starts, ends``: the pieces of each whole text and their spans.

    ``starts`` and ``ends`` are byte offsets in the UTF-8 text as it came. The first
    piece's leading space, which the model adds, has no bytes there.
    """

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            *columns, counts = encoder(model).encode(block)
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            lists = (pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in columns)
            yield {"doc_id": batch.column("doc_id")[block.first : block.last]} | dict(
                zip(("ids", "starts", "ends"), lists, strict=True)
            )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, ENCODED)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` of ``encoded`` with the text that the ids stand for, in ``decoded``."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for first in range(0, batch.num_rows, 1024):
            part = batch.slice(first, 1024)
            ids = part.column("ids").fill_null([])
            counts = np.diff(np.asarray(ids.offsets))
            texts = encoder(model).decode(np.asarray(ids.flatten()), counts)
            yield {"doc_id": part.column("doc_id"), "ids": ids, "decoded": texts}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded string")
