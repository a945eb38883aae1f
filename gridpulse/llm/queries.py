"""Digest queries: each applies one operator to its whole table in a folder.

A digest states every row's outcome with counts, checksums and ids instead of texts, so
that results can be compared across runs and machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import (
    conversation_trie,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    periodic_runs,
    quality,
    sentence_pieces,
    sharding,
    substring_dedup,
    suffix_dedup,
    training_order,
    url_templates,
)
from gridpulse.llm.tables import read_table, written
from gridpulse.llm.tokens import read_tokenizer
from gridpulse.session import new_work_folder

URL_RULES = [
    url_templates.UrlRule("org", "/", "allow"),
    url_templates.UrlRule("example.org", "/es/", "block"),
    url_templates.UrlRule("example.org", "/en/1", "block"),
    url_templates.UrlRule("com", "/fr/", "allow"),
    url_templates.UrlRule("com", "/de/", "block"),
]
N_SHARDS = 16
ORDER_KEY = 20260301


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.judge_quality(docs, model).drop("toxic_score")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with shards of near equal bytes."""
    slotted = sharding.with_slots(read_table(spark, folder, "documents"))
    placed = sharding.assign_shards(slotted, sharding.balanced_map(slotted, N_SHARDS))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "vslot",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    docs = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    counts = docs.select("doc_id", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counts.join(leaks, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("hit_words").isNull(), 0).otherwise(n_hit).cast("long").alias("n_hit"),
        F.when(F.col("item_ids").isNull(), 0).otherwise(F.size("item_ids")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(ids, ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near duplicates of every document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def fuzzy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, removed lines and a checksum of what is left of every document."""
    cut = line_dedup.deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as later copies of long strings."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def suffix_tree_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages."""
    cut = substring_dedup.remove_passages(read_table(spark, folder, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in their sequences, with a checksum in place of the token ids."""
    pieces = packing.cut_documents(docs, read_tokenizer())
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(written(digest, "pieces"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Slot, shard and checksum of every token sequence, and the documents that begin in it."""
    path = new_work_folder(spark, "shards")
    path = path if "://" in path else f"file://{path}"
    docs = read_table(spark, folder, "documents")
    return training_order.write_training_order(docs, path, read_tokenizer(), ORDER_KEY)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document, with checksums of their ids and of the text they decode to."""
    model = sentence_pieces.read_model()
    encoded = sentence_pieces.encode_texts(read_table(spark, folder, "documents"), model)
    return sentence_pieces.decode_texts(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and checksums."""
    found = periodic_runs.collapse_runs(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")

    def fuller(best: Column, run: Column) -> Column:
        """The run with more periods, compared without division; the earlier of equal ones."""
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", F.reduce("runs", none, fuller)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a checksum of those that end in each."""
    trie = conversation_trie.build_trie(turns, conversations)
    nodes = trie.nodes.join(conversation_trie.member_digests(trie.ends), ["x", "y"], "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
