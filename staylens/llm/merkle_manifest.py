"""A Merkle tree over the rows of a dataset: one digest for all, and a short proof for each row.

Rows are the leaves of a tree for each group, in an order of their own. Eight
consecutive nodes have a common parent, whose digest is that of their digests one after
the other. The groups' roots are the leaves of a last tree, and its root stands for
the dataset. Whoever has the root can check a row with the digests beside the row's
way up, without the other rows.

Each level is a pivot: conditional aggregates spread the children of a parent into
eight columns, one for each slot. All columns together are hashed to the parent's
digest. All but the own one are a child's siblings. So the way up and the way back
down take a shuffle for each level, an eighth as large as the one below, and no task
holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.batches import saved

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
#: A step of a proof: the siblings' digests to the left and to the right, each joined.
STEP = "struct<before:string,after:string>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of the values one after the other: each its length in bytes, a colon and itself, or - if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, from the row's own run up to the root."""
    return F.aggregate(proof, F.lit(""), lambda text, step: F.concat(text, step["before"], step["after"]))


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their place in their group (`at`, from 0) and the size of the group (`n`).

    Groups are known by the column `group`. Rows are sorted by ranges, so a large one is spread over many tasks.
    """
    ranged = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ranged = saved(ranged.drop(*order).withColumn("row_no", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("row_no", 33)  # the rest of the number counts the rows of that part
    runs = ranged.groupBy("group", part.alias("part")).agg(F.min("row_no").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("group")
    shift = F.sum("size").over(group.orderBy("part")) - F.col("size") - F.col("first")
    # One row for each part, and one more for each group that begins in it. Stored, so that Spark knows its size.
    runs = runs.select(F.col("group").alias("own_group"), "part", shift.alias("shift"), F.sum("size").over(group).alias("n"))
    both = ranged.join(saved(runs, "manifest_runs"), F.col("group").eqNullSafe(F.col("own_group")) & (part == F.col("part")))
    return both.select("group", "n", (F.col("row_no") + F.col("shift")).alias("at"), "child")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above nodes with the columns group, n, at and child (a struct with a digest).

    Columns: group, n (still the number of children in the group), at, the children in SLOTS, and digest.
    """
    slots = [F.first(F.when(F.col("at") % FANOUT == i, F.col("child")), ignorenulls=True).alias(s) for i, s in enumerate(SLOTS)]
    pivot = nodes.groupBy("group", "n", F.floor(F.col("at") / FANOUT).alias("at")).agg(*slots)
    joined = F.concat_ws("", *[f"{s}.digest" for s in SLOTS])
    # The root of a small group stays as it is until the largest group has come to its own.
    digest = F.when(F.col("n") == 1, F.col(f"{SLOTS[0]}.digest")).otherwise(F.sha2(joined, 256))
    return saved(pivot.withColumn("digest", digest), "manifest_level")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels above the leaves, up to the one where each group has a single node."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels = [_parents(leaves)]
    while largest > FANOUT:
        largest = -(-largest // FANOUT)
        nodes = levels[-1].select("group", F.ceil(F.col("n") / FANOUT).alias("n"), "at", F.struct("digest").alias("child"))
        levels.append(_parents(nodes))
    return levels


def _with_proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(child, subroot, proof) for every leaf. roots: (group, subroot, proof) for the root of each group."""
    known = roots.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels):
        known = known.withColumnsRenamed({"group": "own_group", "at": "own_at"})
        level = level.join(known, F.col("group").eqNullSafe(F.col("own_group")) & (F.col("at") == F.col("own_at")))
        children = []
        for i, slot in enumerate(SLOTS):
            before, after = (F.concat_ws("", *[f"{s}.digest" for s in some]) for some in (SLOTS[:i], SLOTS[i + 1 :]))
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            proof = F.when(F.col("n") == 1, F.col("proof")).otherwise(F.concat(step, "proof"))
            child = F.struct((F.col("at") * FANOUT + i).alias("at"), F.col(slot).alias("child"), proof.alias("proof"))
            children.append(F.when(F.col(slot).isNotNull(), child))
        known = level.select("group", "subroot", F.inline(F.array_compact(F.array(*children))))
    return known.select("child", "subroot", "proof")


def manifest(leaves: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """The leaves, all columns, with subroot, root and proof (columns of these names are replaced).

    digest: the column with each row's digest, see row_digest. The rows of a group follow
    each other by `order` and then by digest. Nulls come first, and text compares by its
    bytes. Rows that agree in all of these may swap their places. subroot is the root
    of the group's tree: its only leaf, if it has one. root is that of the tree over
    all subroots, by group. proof has the siblings' digests on each level, see folded() and
    proof_text(); it is empty if there are no other rows. A table without rows gives none.
    """
    keys = {f"key_{i}": F.col(c) for i, c in enumerate([*order, digest])}
    child = F.struct(F.col(digest).alias("digest"), F.struct(*[F.col(c) for c in leaves.columns]).alias("row"))
    placed = leaves.select(F.col(group).alias("group"), child.alias("child"), *[c.alias(k) for k, c in keys.items()])
    levels = _levels(numbered(placed, list(keys)))

    groups = levels[-1].select(F.lit(0).alias("group"), F.struct("digest", F.col("group").alias("row")).alias("child"), F.col("group").alias("key"))
    above = _levels(numbered(groups, ["key"]))
    top = above[-1].select("group", F.lit("").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("proof"))
    roots = saved(_with_proofs(above, top).select(F.col("child.row").alias("group"), F.col("child.digest").alias("subroot"), "proof"), "manifest_groups")
    root = above[-1].select("digest").first()  # the digest of the whole dataset
    columns = [F.col("child.row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")]
    return _with_proofs(levels, roots).select(*columns, "subroot", F.lit(root and root[0]).alias("root"), "proof")
