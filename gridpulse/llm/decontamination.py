"""Benchmark decontamination by shared word windows, with DataFrame functions alone.

Words are runs of letters, digits and non-ASCII characters, without regard to the case
of A to Z. Every window of ten words of a benchmark item is looked up in all texts: the
windows' hashes are broadcast if their counted number is within a bound and shuffled
otherwise, and each hit is verified on the words themselves. An item of fewer words is
one window.

Null, empty and wordless texts hit nothing, and such items occur nowhere. Repeated
windows and items each count where they occur. Texts are matched as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import written

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = WORD.replace("[^", "[")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """The words of ``text``; splitting takes a fifth of the time of extracting matches."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def quick_lower(text: Column) -> Column:
    """Full lower case that doesn't depend on neighbouring words: a sigma is the same at every place."""
    return F.replace(F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3"))), F.lit("\u03c2"), F.lit("\u03c3"))


def all_windows(found: Column, lengths: list[int]) -> Column:
    """``place, length, window_hash`` of each run of so many words."""

    def of_length(n: int) -> Column:
        places = F.when(F.size(found) >= n, F.sequence(F.lit(0), F.size(found) - n))
        return F.transform(
            F.coalesce(places, F.array().cast("array<int>")),
            lambda i: F.struct(
                i.alias("place"), F.lit(n).alias("length"), F.xxhash64(F.slice(found, i + 1, n)).alias("window_hash")
            ),
        )

    return F.concat(*[of_length(n) for n in lengths])


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, length, window_words, window_hash`` for each distinct window of an item.

    The hash is that of ``quick_lower``. It is a coarser match than the rule's, which
    changes A to Z alone, but quicker on long texts, and loses no window.
    """
    found = items.select("item_id", words(F.translate("text", UPPER, LOWER)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    places = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("i")
    return (
        found.select("item_id", "w", length.alias("length"))
        .select("item_id", "w", "length", places)
        .select("item_id", "length", F.slice("w", F.col("i"), F.col("length")).alias("window_words"))
        .distinct()
        .withColumn("window_hash", F.xxhash64(F.transform("window_words", quick_lower)))
    )


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, hit_words, item_ids`` of the texts that hold a window of an item.

    ``hit_words`` are the places of all words inside such a window; 0 is the first word.
    """
    windows = written(benchmark_windows(items, size), "benchmark-windows")
    keys = windows.select("window_hash", "length").distinct()
    lengths = sorted(r.length for r in keys.select("length").distinct().collect())
    if not lengths:
        return docs.select("doc_id", F.array().cast("array<int>").alias("hit_words"), F.array("doc_id").alias("item_ids")).limit(0)
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    texts = docs.select("doc_id", "text")
    candidates = (
        texts.select("doc_id", words(quick_lower(F.col("text"))).alias("w"))
        .select("doc_id", F.explode(all_windows(F.col("w"), lengths)).alias("at"))
        .select("doc_id", "at.*")
        .join(keys, ["window_hash", "length"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "length")).alias("places"))
    )
    verified = (
        texts.join(candidates, "doc_id")
        .select("doc_id", words(F.translate("text", UPPER, LOWER)).alias("w"), "places")
        .select(
            "doc_id",
            F.explode(
                F.transform(
                    "places",
                    lambda p: F.struct(
                        p["place"].alias("place"),
                        p["length"].alias("length"),
                        F.slice("w", p["place"] + 1, p["length"]).alias("window_words"),
                    ),
                )
            ).alias("at"),
        )
        .select("doc_id", "at.*")
        .join(windows.select("item_id", "window_words"), "window_words")
    )
    covered = F.sequence(F.col("place"), F.col("place") + F.col("length") - 1)
    return verified.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hit_words"),
        F.collect_set("item_id").alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    return docs.join(find_leaks(docs, items).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the words inside benchmark windows cut from ``text``.

    A cut word takes the separators after it along; all else stays as it is.
    """
    leaks = find_leaks(docs, items).select("doc_id", "hit_words")
    lead = F.regexp_extract("text", rf"\A(?:{SEPARATORS})?", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"{WORD}(?:{SEPARATORS})?"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("hit_words", i))
    cut = docs.select("doc_id", "text").join(leaks, "doc_id").select(
        F.col("doc_id").alias("_cut_id"), F.concat(lead, F.array_join(kept, "")).alias("_cut_text")
    )
    text = F.coalesce("_cut_text", "text").alias("text")
    columns = [text if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return docs.join(cut, F.col("doc_id") == F.col("_cut_id"), "left").select(columns)
