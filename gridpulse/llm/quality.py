"""Quality rules: keep texts that read more like trusted text than like the corpus.

Two multinomials over hashed byte n-grams are counted, one over every text of the
corpus, one over trusted texts. A text's score is the mean log-ratio of the two over
its n-grams, so long and short texts compare. A text is kept if its score reaches a
threshold set on labelled texts, and if it passes two base rules: enough words, and
not too many of them in repeated passages.

A few insults vanish in the mean over a long text. So every window of a few words is also
scored by how much more often its n-grams occur in toxic texts than in others, and a text
goes if its worst window exceeds a limit that nearly all clean labelled texts keep.

Null and empty texts have no words and fail the base rule. Repeated rows are judged
alike. Every text gets a verdict from the whole of its content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches
from gridpulse.llm.text import (
    BYTE_CODES,
    Block,
    Words,
    blocks,
    distinct,
    find_words,
    gram_hashes,
    positions,
    prefix_sums,
    span_hashes,
)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """``n_labelled``: at most so many labelled texts fit the trusted counts and the
    threshold; they are the same ones on every run. The corpus counts take all texts."""

    gram_bytes: int = 4
    bucket_bits: int = 17
    n_labelled: int = 20_000
    prior_grams: float = 50_000.0
    min_words: int = 20
    max_repeat_percent: int = 30
    toxic_words: int = 2
    max_clean_loss: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Log-ratios per n-gram bucket, the least score and the highest toxic score that are kept."""

    ratios: np.ndarray
    threshold: float
    rules: QualityRules
    toxic_ratios: np.ndarray
    toxic_limit: float = float("inf")


def fit_quality(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel:
    """Count the corpus and its trusted part, and set the threshold.

    ``docs`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality`` (1 is good)
    and ``toxic``. Half of the labelled texts give the trusted counts, the other half the
    threshold, which best separates good from bad, and the toxic limit. Trusted texts weigh so that their
    languages have the corpus's shares: a language with few labels isn't taken for bad
    text. Without labels of both qualities there is no threshold, and without toxic ones no limit.
    """
    docs = docs.select("doc_id", "text", "lang")
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rules.n_labelled)
        .toPandas()
    )
    fitted = labelled.iloc[::2]
    trusted = fitted.doc_id[(fitted.quality == 1) & (fitted.toxic == 0)].to_numpy(np.int64)
    kinds = [fitted.doc_id[fitted.toxic == kind].to_numpy(np.int64) for kind in (1, 0)]
    corpus, target, toxic, clean = count_grams(docs, language_weights(docs, trusted), kinds, rules)
    base = (corpus + 1) / (corpus.sum() + len(corpus))
    share = (target + rules.prior_grams * base) / (target.sum() + rules.prior_grams)
    model = QualityModel(np.log(share / base), float("-inf"), rules, toxic_log_ratios(toxic, clean, *map(len, kinds)))

    held = labelled.iloc[1::2][["doc_id", "quality", "toxic"]]
    if held.empty or (held.quality.nunique() < 2 and not len(kinds[0])):
        return model
    rated = held.quality.nunique() == 2
    held = docs.sparkSession.createDataFrame(held.astype("int64"))
    scores = judge_quality(docs.join(F.broadcast(held), "doc_id", "left_semi"), model)
    found = scores.where("not base_failed").join(F.broadcast(held), "doc_id")
    found = found.select("score", "toxic_score", "quality", "toxic").toPandas()
    if rated:
        # Toxic texts of good quality are neither: the limit judges them, and the mean can't tell them apart.
        told = found[(found.quality != 1) | (found.toxic == 0)]
        model = replace(model, threshold=best_threshold(told.score, told.quality == 1))
    harmless = found.toxic_score[found.toxic == 0]
    if len(kinds[0]) and len(harmless):
        model = replace(model, toxic_limit=float(np.quantile(harmless, 1 - rules.max_clean_loss, method="higher")))
    return model


def toxic_log_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts than in clean ones, from numbers of texts."""
    either = (toxic + clean + 1) / (n_toxic + n_clean + 2)
    return np.log((toxic + either) / (n_toxic + 1)) - np.log((clean + either) / (n_clean + 1))


def language_weights(docs: DataFrame, trusted: np.ndarray) -> dict[int, float]:
    """A weight for each trusted text: its language's share of the corpus over its share of them."""
    if not len(trusted):
        return {}
    size = F.octet_length("text").cast("long")
    ids = F.broadcast(docs.sparkSession.createDataFrame(trusted.reshape(-1, 1).tolist(), "doc_id long"))
    found = docs.join(ids, "doc_id").select("doc_id", "lang", size.alias("bytes")).toPandas()
    mine = found.groupby("lang", dropna=False)["bytes"].sum().rename("mine").reset_index()
    langs = F.broadcast(docs.sparkSession.createDataFrame([(x,) for x in mine.lang], "lang string"))
    whole = docs.join(langs, docs.lang.eqNullSafe(langs.lang), "left_semi").groupBy("lang").agg(F.sum(size).alias("all"))
    found = found.merge(mine, on="lang").merge(whole.toPandas(), on="lang")
    weights = found["all"] / found["mine"].clip(lower=1)
    weights *= found["bytes"].sum() / max((weights * found["bytes"]).sum(), 1)
    return dict(zip(found.doc_id.astype(int), weights.astype(float), strict=True))


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The cut that best separates good from bad, each kind weighing the same."""
    scores, good = np.asarray(scores, float), np.asarray(good, bool)
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    below = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    below[:-1][scores[1:] == scores[:-1]] = -np.inf  # equal scores stay together
    cut = int(np.argmax(below))
    return float(scores[cut] + np.inf) if cut == len(scores) - 1 else float((scores[cut] + scores[cut + 1]) / 2)


def gram_buckets(block: Block, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram from each byte, and whether it lies within one text."""
    padded = np.concatenate([block.data, np.zeros(rules.gram_bytes, np.uint8)])
    packed = np.zeros(len(block.data), np.uint64)
    for i in range(rules.gram_bytes):
        packed = packed << np.uint64(8) | padded[i : i + len(packed)]
    buckets = packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - rules.bucket_bits)
    whole = np.ones(len(packed), bool)
    for i in range(1, rules.gram_bytes):
        whole[np.maximum(block.offsets[1:] - i, block.offsets[:-1])[np.diff(block.offsets) > 0]] = False
    return buckets.astype(np.int64), whole


def count_grams(
    docs: DataFrame, weights: dict[int, float], kinds: list[np.ndarray], rules: QualityRules
) -> np.ndarray:
    """N-gram counts of all texts, and weighted counts of those with an id in ``weights``.

    A row for each array of ids in ``kinds`` follows: in how many of its texts each n-gram
    occurs. Tasks count their own texts; the counts are summed in parts, so the driver gets
    a few arrays of fixed size.
    """
    size, part = 1 << rules.bucket_bits, 1 << min(rules.bucket_bits, 12)
    n_rows = 2 + len(kinds)
    labelled = np.unique(np.concatenate([np.array(list(weights), np.int64), *kinds]))
    members = [set(ids.tolist()) for ids in kinds]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_rows, size))
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").cast("int64").fill_null(-1))
            known = np.isin(ids, labelled)
            for block in blocks(batch.column("text")):
                buckets, whole = gram_buckets(block, rules)
                totals[0] += np.bincount(buckets[whole], minlength=size)
                for row in np.flatnonzero(known[block.first : block.last]):
                    span = slice(block.offsets[row], block.offsets[row + 1])
                    counts = np.bincount(buckets[span][whole[span]], minlength=size)
                    doc_id = int(ids[block.first + row])
                    totals[1] += weights.get(doc_id, 0.0) * counts
                    for kind, held in enumerate(members):
                        if doc_id in held:
                            totals[2 + kind] += counts > 0
        yield packed(totals.reshape(n_rows, -1, part).transpose(1, 0, 2))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[key] = sums.get(key, 0) + np.frombuffer(counts)
        if sums:
            yield packed(np.stack(list(sums.values())), list(sums))

    def packed(parts: np.ndarray, keys: list[int] | None = None) -> pa.RecordBatch:
        keys = list(range(len(parts))) if keys is None else keys
        return pa.RecordBatch.from_pydict({"part": pa.array(keys, pa.int32()), "counts": [p.tobytes() for p in parts]})

    schema = "part int, counts binary"
    rows = docs.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    totals = np.zeros((n_rows, size))
    for row in rows:
        totals[:, row.part * part : (row.part + 1) * part] = np.frombuffer(row.counts).reshape(n_rows, part)
    return totals


def judge_block(block: Block, model: QualityModel) -> dict[str, np.ndarray]:
    """Counts, score and verdict of each text of a block."""
    words, lengths = find_words(block), np.diff(block.offsets)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    n_words = np.diff(words.first)
    sums = prefix_sums(BYTE_CODES[block.data])
    hashes = span_hashes(sums, words.starts, words.ends)
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[words.starts] += 1
    np.subtract.at(in_word, words.ends, 1)
    first_bytes = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & (block.data & 0xC0 != 0x80)

    buckets, whole = gram_buckets(block, model.rules)
    n_grams = np.maximum(lengths - model.rules.gram_bytes + 1, 0)
    score = per_text(np.where(whole, model.ratios[buckets], 0.0)) / np.maximum(n_grams, 1)
    toxic_score = worst_windows(np.where(whole, model.toxic_ratios[buckets], 0.0), words, model.rules)
    n_repeat = repeated_words(hashes, words.first)
    failed = (n_words < model.rules.min_words) | (100 * n_repeat > model.rules.max_repeat_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(first_bytes),
        "n_symbols": per_text(SYMBOLS[block.data]),
        "n_dup_lines": repeated_lines(block, words.starts, sums),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & (score >= model.threshold) & (toxic_score <= model.toxic_limit),
        "score": score,
        "toxic_score": toxic_score,
    }


def worst_windows(values: np.ndarray, words: Words, rules: QualityRules) -> np.ndarray:
    """Per text, the highest mean of its n-grams' values in a window of words; 0 without a window."""
    counts = np.maximum(np.diff(words.first) - rules.toxic_words + 1, 0)
    worst = np.zeros(len(counts))
    at = positions(words.first[:-1], counts)
    if len(at):
        starts = words.starts[at]
        ends = np.maximum(words.ends[at + rules.toxic_words - 1] - rules.gram_bytes + 1, starts + 1)
        sums = np.concatenate([[0], np.cumsum(values)])
        means = (sums[ends] - sums[starts]) / np.maximum(ends - starts, rules.gram_bytes)
        worst[counts > 0] = np.maximum.reduceat(means, (np.cumsum(counts) - counts)[counts > 0])
    return worst


def text_keys(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a text of the block and 49 bits of a hash in it."""
    return texts.astype(np.uint64) << np.uint64(49) | hashes >> np.uint64(15)


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of words found twice or more in it."""
    counts = np.maximum(np.diff(first) - REPEAT_WORDS + 1, 0)
    starts = positions(first[:-1], counts)
    grams = gram_hashes(hashes, REPEAT_WORDS)
    keys = text_keys(np.repeat(np.arange(len(counts)), counts), grams[starts])
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        found = starts[np.isin(keys, twice)]
        cover[found] += 1
        cover[found + REPEAT_WORDS] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def repeated_lines(block: Block, word_starts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    n_texts = len(block.offsets) - 1
    n_breaks = np.searchsorted(breaks, block.offsets[1:]) - np.searchsorted(breaks, block.offsets[:-1])
    texts = np.repeat(np.arange(n_texts), n_breaks + 1)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    keys = text_keys(texts[worded], span_hashes(sums, starts[worded], ends[worded]))
    owners = (distinct(keys) >> np.uint64(49)).astype(np.int64)
    return np.bincount(texts[worded], minlength=n_texts) - np.bincount(owners, minlength=n_texts)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Counts, ``score``, ``toxic_score`` and the verdict ``kept`` of each row of ``docs``."""

    def judge(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            yield {"doc_id": batch.column("doc_id")[block.first : block.last], **judge_block(block, model)}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, score double, toxic_score double",
    )


def keep_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge_block(b, model)["kept"] for b in blocks(batch.column("text"))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)
