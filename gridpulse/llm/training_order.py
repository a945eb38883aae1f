"""Token sequences written to disk in training order.

Texts become token ids, joined with an end token after each and cut into sequences of one
length. A keyed Feistel network permutes the numbers from 0 to N - 1: results outside the
range go through it again until they fall inside (cycle-walking). So each sequence
gets a slot in a global order without sorting or storing the order, and the same key
gives the same order again. Ranges of slots are shards, files of records of one size:
training reads them one after another and resumes at any slot by seeking.

Null and empty texts are one end token. Repeated rows are written as often as they occur.
The last sequence of each task is filled up with end tokens. ``texts`` lists where in a
sequence each document begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import written
from gridpulse.llm.text import blocks, mix
from gridpulse.llm.tokens import END_ID, encoder, with_ends

SEQUENCE = 2048
SHARD_SEQUENCES = 4096
TOKEN = np.dtype("<u2")  # vocabularies of up to 65,536 tokens
ROUNDS = 6
CODEC = "zstd"  # of sequences on their way to the shards: shuffles barely compress token ids by themselves


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` in a permutation of ``range(n)`` that ``key`` chooses."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    slots, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= n]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE) -> DataFrame:
    """``part, place, packed, texts``: the sequences of each task, numbered from 0, each compressed."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        rest, doc_ids, begins = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def sequences(ids: np.ndarray) -> pa.RecordBatch:
            n = len(ids) // size
            rows = np.searchsorted(begins, np.arange(n + 1) * size)
            texts = pa.StructArray.from_arrays(
                [pa.array(doc_ids[: rows[-1]]), pa.array((begins[: rows[-1]] % size).astype(np.int32))], ["doc_id", "begin"]
            )
            records = ids[: n * size].astype(TOKEN).reshape(n, size)
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(n, part, np.int32)),
                    "place": np.arange(place, place + n),
                    "packed": pa.array([pa.compress(r.tobytes(), CODEC, asbytes=True) for r in records], pa.binary()),
                    "texts": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), texts),
                }
            )

        for batch in batches:
            owners = np.asarray(batch.column("doc_id").fill_null(-1))
            for block in blocks(batch.column("text")):
                ids, counts = with_ends(*encoder(shared.value).encode(block))
                begins = np.append(begins, len(rest) + np.cumsum(counts) - counts)
                doc_ids = np.append(doc_ids, owners[block.first : block.last])
                rest = np.append(rest, ids)
                n = len(rest) // size
                if n:
                    yield sequences(rest)
                    place, rest = place + n, rest[n * size :]
                    later = begins >= n * size
                    begins, doc_ids = begins[later] - n * size, doc_ids[later]
        if len(rest):
            yield sequences(np.append(rest, np.full(size - len(rest), END_ID, np.uint32)))

    schema = "part int, place long, packed binary, texts array<struct<doc_id: long, begin: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_order(
    docs: DataFrame, folder: str, tokenizer_json: str, key: int, size: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write the shards to ``folder``, a path or URI that every executor reaches.

    Returns their index: ``slot, shard, row, ids_crc32, texts``. A shard is written under
    a name of its own and then renamed, so a task that runs again replaces whole files.
    """
    spark = docs.sparkSession
    sequences = written(token_sequences(docs, tokenizer_json, size), "token-sequences")
    # One number a task: small beside the data at any size.
    parts = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()
    total = int(parts["n"].sum())
    first = spark.sparkContext.broadcast(dict(zip(parts["part"], parts["n"].cumsum() - parts["n"], strict=True)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                before = np.array([first.value[p] for p in batch.column("part").to_pylist()])
                slots = permute(before + np.asarray(batch.column("place")), total, key)
                columns = {"slot": slots, "shard": slots // per_shard}
                yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c) for c in ("packed", "texts")})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, current, mark = None, None, uuid4().hex

        def close() -> None:
            if out is not None:
                out.close()
                store.move(f"{shard_path(root, current)}.{mark}", shard_path(root, current))

        for batch in batches:
            crcs = []
            for shard, packed in zip(batch.column("shard").to_pylist(), batch.column("packed"), strict=True):
                if shard != current:
                    close()
                    current = shard
                    store.create_dir(root)
                    out = store.open_output_stream(f"{shard_path(root, shard)}.{mark}")
                record = pa.decompress(packed.as_buffer(), size * TOKEN.itemsize, CODEC)
                out.write(record)
                crcs.append(zlib.crc32(record))
            slots = np.asarray(batch.column("slot"))
            yield pa.RecordBatch.from_pydict(
                {
                    "slot": slots,
                    "shard": slots // per_shard,
                    "row": slots % per_shard,
                    "ids_crc32": pa.array(crcs, pa.int64()),
                    "texts": batch.column("texts"),
                }
            )
        close()

    texts = "texts array<struct<doc_id: long, begin: int>>"
    ranged = sequences.mapInArrow(place, f"slot long, shard long, packed binary, {texts}")
    ordered = ranged.repartition("shard").sortWithinPartitions("slot")
    index = ordered.mapInArrow(write, f"slot long, shard long, row long, ids_crc32 long, {texts}")
    return written(index, "shard-index")


def read_slots(folder: str, first: int, last: int, size: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences of slots ``first`` to ``last - 1``, read in order by seeking."""
    store, root = fs.FileSystem.from_uri(folder)
    stride = size * TOKEN.itemsize
    while first < last:
        shard, row = divmod(first, per_shard)
        with store.open_input_file(shard_path(root, shard)) as records:
            records.seek(row * stride)
            for _ in range(min(last - first, per_shard - row)):
                yield np.frombuffer(records.read(stride), TOKEN)
                first += 1


def check_shards(folder: str, index: DataFrame, size: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot, ids_crc32`` as read back from the files, one task or more for each shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, n in zip(batch.column("shard").to_pylist(), batch.column("n").to_pylist(), strict=True):
                first = shard * per_shard
                crcs = [zlib.crc32(s.tobytes()) for s in read_slots(folder, first, first + n, size, per_shard)]
                yield pa.RecordBatch.from_pydict({"slot": np.arange(first, first + n), "ids_crc32": pa.array(crcs, pa.int64())})

    shards = index.groupBy("shard").agg(F.count("*").alias("n"))
    return shards.mapInArrow(read, "slot long, ids_crc32 long")
