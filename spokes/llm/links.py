"""Groups of similar sets without all pairs: each set is compared with a few others, not with every neighbour.

Sets that share an indexed token form a group; its smallest id is the hub. Every member is
compared with the hub. Where a large group doesn't all match it, every member is compared with
the group's centre too, the member whose tokens are the group's most common ones: copies of
one original are closest to the least edited copy. The pairs still open are bounded before they are
compared: by the triangle inequality of Jaccard distance, and by how many tokens two sets
can share inside and outside the centre. No match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.shared import written

CROWD = 16  # members from which on a group gets a centre; smaller groups have few pairs


def hub_pairs(index: DataFrame) -> DataFrame:
    """Distinct (id, hub) from ``index`` (token, id): the hub is the smallest id with the same token."""
    members = Window.partitionBy("token").orderBy("id")
    return index.withColumn("hub", F.first("id").over(members)).where("id > hub").select("id", "hub").distinct()


def token_use(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(hub, id, alone, met): for each set in ``members`` (hub, id), how many of its tokens no other set of
    the group has, and how often its tokens occur in the group in all."""
    everyone = members.union(members.select("hub", F.col("hub").alias("id")).distinct())
    tokens = everyone.join(sets.withColumnRenamed("set_id", "id"), "id").select("hub", "id", F.explode("keys").alias("token"))
    counts = tokens.groupBy("hub", "token").agg(F.count("*").alias("n"))
    return tokens.join(counts, ["hub", "token"]).groupBy("hub", "id").agg(F.count_if(F.col("n") == 1).alias("alone"), F.sum("n").alias("met"))


def unsettled(compared: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """(hub, id, size, similarity, common, centre): members of groups that don't all match their hub.

    ``compared`` has id, size, hub, similarity and linked; ``sets`` has set_id and keys.
    ``common`` bounds how many tokens a member can share with any other; members that it rules
    out are left out. ``centre`` is the id of a large group's centre.
    """
    groups = compared.groupBy("hub").agg(F.count("*").alias("n"), F.bool_and("linked").alias("settled")).where("n > 1 AND NOT settled")
    members = written(compared.join(groups, "hub").select("hub", "n", "id", "size", "similarity"), "members")
    use = token_use(members.where(F.col("n") >= CROWD).select("hub", "id"), sets)
    members = members.join(use, ["hub", "id"], "left").withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0)))
    members = written(members.where(100 * F.col("common") >= similarity_pct * F.col("size")), "members")
    centres = members.where(F.col("n") >= CROWD).groupBy("hub").agg(F.max_by("id", F.struct(F.col("met") / F.sqrt("size"), "id")).alias("centre"))
    return members.join(centres, "hub", "left").select("hub", "id", "size", "similarity", "common", "centre")


def centre_pairs(members: DataFrame) -> DataFrame:
    """(id, hub) pairs of each of the ``members`` with its group's centre."""
    return members.where("id <> centre").select("id", F.col("centre").alias("hub")).distinct()


def beside_centre(members: DataFrame, central: DataFrame) -> DataFrame:
    """``members`` other than centres, with how many tokens they have ``inside`` their centre and can share ``outside`` it."""
    inside = central.select("id", F.col("hub").alias("centre"), F.col("shared").alias("inside"))
    found = members.where("centre IS NULL OR id <> centre").join(inside, ["id", "centre"], "left").fillna(0, ["inside"])
    return found.withColumn("outside", F.col("common") - F.col("inside"))


def may_match(similarity_pct: int) -> Column:
    """Whether the bounds let the members ``a`` and ``b`` of one group match."""
    overlap = similarity_pct / (100 + similarity_pct) * (F.col("a.size") + F.col("b.size"))
    shared = F.least("a.inside", "b.inside") + F.least("a.outside", "b.outside")
    return (F.abs(F.col("a.similarity") - F.col("b.similarity")) <= 1 - similarity_pct / 100 + 1e-9) & (shared >= overlap - 1e-6)


def open_pairs(members: DataFrame, central: DataFrame, labels: DataFrame, similarity_pct: int) -> DataFrame:
    """(id, hub) pairs still open: ``members`` of one group that are in different components so far.

    ``central`` has id, hub and shared of the pairs with centres; ``labels`` has id and component.
    What two sets share lies in the centre or outside it, which bounds it from both parts.
    """
    main = labels.select(F.col("id").alias("main"), F.col("component").alias("main_label"))
    found = (
        beside_centre(members, central).withColumn("main", F.coalesce("centre", "hub")).join(labels, "id", "left").join(main, "main", "left")
        .withColumn("label", F.coalesce("component", "id"))
    )
    found = written(found.withColumn("loose", F.col("label") != F.coalesce("main_label", "main")), "members")
    row = F.struct("id", "size", "similarity", "label", "inside", "outside")
    return (
        found.where("loose").select("hub", row.alias("a")).join(found.select("hub", row.alias("b")), "hub")
        .where((F.col("a.label") != F.col("b.label")) & may_match(similarity_pct))
        .select(F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("hub")).distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (id, hub): the smallest id that links lead to.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest id next to it. Chains shrink by half or more a turn.
    """
    edges = written(links.select("id", "hub").where("id <> hub").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("hub").alias("id"), F.col("id").alias("hub")))
        least = both.groupBy("id").agg(F.least(F.min("hub"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("hub > id").select(F.col("hub").alias("id"), F.col("least").alias("hub")).distinct()
        ordered = large.select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).where("id <> hub")
        down = ordered.groupBy("id").agg(F.min("hub").alias("least"))
        small = ordered.join(down, "id").select(F.explode(F.array("id", "hub")).alias("id"), F.col("least").alias("hub")).where("id <> hub")
        edges = written(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "hub"))).first()
        if now == state:
            return edges.select("id", F.col("hub").alias("component")).union(edges.select("hub", "hub").distinct())
        state = now
