"""Links between similar sets: banding, exact verification, components.

Sets arrive as sketches (size, digest and band keys). Sets with equal digests are one
class, so copies cost one row each. Classes that share a band key are candidates. In each
bucket all members are first compared with its most central one, the member whose other
buckets are fullest: in a group of copies that is the text they derive from. What stays
in different components but shares a bucket is then compared pair by pair in small buckets.
In crowded ones each set is reduced to its differences from the central one; crowded buckets
whose central members are linked share one centre, since they mostly hold the same sets. Two
similar sets of which one is far from the centre must have many differences in common, so
candidates are the sets that share some of their rarest ones. Copies with changes of their own
don't, however many there are. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components
from gridpulse.llm.tables import written

SMALL_BUCKET = 16
CENTRE_COPIES = 16  # spread the members of one centre over as many tasks
SKETCH = "id long, n long, digest_a long, digest_b long, bands array<long>"


def similar_groups(
    sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    as_items: Callable[[DataFrame], DataFrame] = lambda df: df,
    compare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """``id, component_id`` of every id in ``sketches`` with a set that isn't empty.

    Two sets are linked if 100 times their intersection is at least ``percent`` times
    their union. ``load_sets`` gets a table of ids and returns ``id, held`` for them. What
    takes less room than its items may be held as it is: ``as_items`` then turns the column
    ``held`` into arrays of distinct items, and ``compare`` gets ``a, b, held_a, held_b`` and
    ``percent`` and returns the similar pairs.
    """
    digest = ["n", "digest_a", "digest_b"]
    sketches = sketches.where("n > 0")
    classes = sketches.groupBy(digest).agg(F.min("id").alias("rep"))
    first = sketches.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    groups = linked_groups(first, load_sets, percent, as_items, compare).withColumnRenamed("id", "rep")
    return (
        sketches.select("id", *digest)
        .join(classes, digest)
        .join(groups, "rep", "left")
        .select("id", F.coalesce("component_id", "rep").alias("component_id"))
    )


def linked_groups(
    sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    as_items: Callable[[DataFrame], DataFrame] = lambda df: df,
    compare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """``id, component_id`` of every id that has a link, for sets that all differ.

    ``sketches`` holds ``id, n, bands`` of sets that aren't empty; for the rest see ``similar_groups``.
    """
    compare = compare or similar_arrays
    fits = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    keyed = sketches.select("id", "n", F.explode("bands").alias("band"))
    # Counted where they meet: most keys occur once, and so each is shuffled once.
    filled = keyed.withColumn("fill", F.count("*").over(Window.partitionBy("band")))
    members = written(filled.where("fill > 1"), "band-members")
    sets = written(load_sets(members.select("id").distinct()), "candidate-sets")

    weighed = members.withColumn("weight", F.sum(F.log2("fill")).over(Window.partitionBy("id")))
    hubs = weighed.groupBy("band").agg(F.max(F.struct("weight", -F.col("id"), "n")).alias("top"))
    members = written(weighed.drop("weight").join(hubs, "band").withColumn("hub", -F.col("top.col2")), "central-members")
    starred = members.where("id <> hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"), F.col("n").alias("n_a"), F.col("top.n").alias("n_b")
    )
    links = written(confirmed(starred.where(fits), sets, percent, compare), "confirmed-links")
    groups = connected_components(links)

    # Pairs that a bucket still holds in different components; of two members, the only pair has been compared.
    placed = members.where("fill > 2").join(groups, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = written(placed.drop("component_id").join(mixed.select("band"), "band", "left_semi"), "mixed-buckets")
    small = apart(placed.where(F.col("fill") <= SMALL_BUCKET), "band")
    crowded = written(with_centres(placed.where(F.col("fill") > SMALL_BUCKET)), "crowded-buckets")
    known = crowded.select("id").union(crowded.select("hub")).distinct()
    items = written(as_items(sets.join(known, "id", "left_semi")), "crowded-sets")
    strangers = crowded.where("part <> part_hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"), F.col("n").alias("n_a"), F.col("n_hub").alias("n_b")
    )
    near = small.unionByName(strangers).unionByName(alike_differences(crowded, items, percent)).where(fits)
    more = confirmed(near.join(starred.select("a", "b"), ["a", "b"], "left_anti"), sets, percent, compare)
    return connected_components(links.unionByName(more))


def apart(members: DataFrame, key: str) -> DataFrame:
    """Pairs ``a, b`` that share ``key`` but are in different components."""
    a, b = (
        members.select(key, F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("part").alias(f"p_{x}"))
        for x in ("a", "b")
    )
    return a.join(b, key).where("p_a <> p_b and a > b").select("a", "b", "n_a", "n_b")


def with_centres(members: DataFrame) -> DataFrame:
    """Each set of crowded buckets with the centres it is compared with: ``id, n, part, hub, n_hub, part_hub``.

    ``members`` holds ``band, id, n, part`` and, as ``hub`` and ``top``, the most central member of
    each band. Of those in one component the most central one stands for all.
    """
    own = members.where("id = hub").select("band", "top", F.col("part").alias("part_hub"))
    centres = own.groupBy("part_hub").agg(F.max("top").alias("top"))
    centres = centres.select("part_hub", (-F.col("top.col2")).alias("hub"), F.col("top.n").alias("n_hub"))
    compared = members.select("band", "id", "n", "part").join(own.select("band", "part_hub"), "band").drop("band").distinct()
    return compared.join(centres, "part_hub").where("id <> hub").select("id", "n", "part", "hub", "n_hub", "part_hub")


def alike_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that can be similar, by their differences from a centre.

    ``members`` holds ``id, n, part, hub, n_hub``. Let a set differ from its centre in d
    items. Two sets are similar if they differ in at most t = (100 - percent) / (100 + percent)
    times their sizes, so they share at least (d_a + d_b - t * (n_a + n_b)) / 2 differences.
    Sets of different components aren't both similar to the centre, which makes this more
    than 0. Only differences count that sets of two components have, one of them far from the
    centre. Sets that share k of m such items also share one of their m - k + 1 rarest.
    """
    near, far = 100 + percent, 100 - percent
    own, centre = F.array_except("held", "hub_held"), F.array_except("hub_held", "held")
    copies = F.explode(F.sequence(F.lit(0), F.lit(CENTRE_COPIES - 1)))
    hubs = members.select("hub").distinct().join(sets.select(F.col("id").alias("hub"), F.col("held").alias("hub_held")), "hub")
    pairs = members.join(sets, "id").withColumn("copy", F.pmod(F.hash("id"), F.lit(CENTRE_COPIES)))
    pairs = pairs.join(hubs.withColumn("copy", copies), ["hub", "copy"])
    differ = pairs.select("hub", "n_hub", "id", "n", "part", F.concat(own, centre).alias("items"))
    differ = differ.withColumn("d", F.size("items").cast("long"))
    differ = differ.withColumn("is_far", F.expr(f"{near} * d > {far} * (n + n_hub)"))
    # The fewest differences that a set shares with any similar one of another component.
    least = F.expr(
        f"if(is_far, ({near} * d - {far} * (n + n_hub) + {2 * near - 1}) div {2 * near},"
        f" ({near} * d - {far} * (n - n_hub)) div {2 * near} + 1)"
    )
    rows = differ.select("hub", "id", "n", "part", "d", "is_far", least.alias("least"), F.explode("items").alias("item"))
    counts = rows.groupBy("hub", "item").agg(
        F.count("*").alias("times"), (F.min("part") < F.max("part")).alias("is_shared"), F.max("is_far").alias("is_any_far")
    )
    counts = counts.where("is_shared and is_any_far").select("hub", "item", "times")
    own = Window.partitionBy("hub", "id")
    ranked = rows.join(counts, ["hub", "item"]).withColumns(
        {"place": F.row_number().over(own.orderBy("times", "item")), "m": F.count("*").over(own)}
    )
    rare = written(ranked.where("place <= m - least + 1").drop("times", "least"), "rare-differences")

    a, b = (rare.select("hub", "item", *(F.col(c).alias(f"{c}_{x}") for c in rare.columns if c not in ("hub", "item"))) for x in ("a", "b"))
    # What follows the first difference in common bounds how many there are.
    enough = (
        f"{2 * near} * (1 + least(m_a - place_a, m_b - place_b)) >= {near} * (d_a + d_b) - {far} * (n_a + n_b)"
    )
    found = a.join(b, ["hub", "item"]).where("is_far_a and part_a <> part_b and (id_a > id_b or not is_far_b)").where(enough)
    return found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b").distinct()


def confirmed(
    pairs: DataFrame, sets: DataFrame, percent: int, compare: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    pairs = pairs.where("a <> b").select("a", "b").distinct()
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("held").alias("held_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("held").alias("held_b")), "b"
    )
    return compare(both.select("a", "b", "held_a", "held_b"), percent)


def similar_arrays(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose arrays of distinct items are similar enough."""
    common, total = F.size(F.array_intersect("held_a", "held_b")), F.size("held_a") + F.size("held_b")
    # 100 * common >= percent * (total - common), with the intersection taken once.
    return pairs.where((100 + percent) * common >= percent * total).select("a", "b")
