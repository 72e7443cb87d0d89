"""A Merkle tree over a dataset, whose proofs show that a row belongs to it unchanged.

Rows of one group are the leaves of a tree, in the order of their key; the
roots of the groups are the leaves of a last tree, whose root stands for the
dataset.  A node is the digest of up to eight nodes below it.

Checkpoint and recompute: only every third level is stored, an eight-hundredth
of the digests beyond the leaves.  To give proofs, each aligned subtree between
two stored levels is built again from its stored nodes inside one row, hands
every node its siblings on the way up, and is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.expressions import let
from cauce.llm.storage import small_side, stored
from cauce.operators.ordering import gapless_numbers

FANOUT = 8
#: Levels from one stored level to the next, and the stored nodes below one node of the next stored level.
STEP = 3
BLOCK = FANOUT**STEP


def leaf_digest(*fields: str) -> Column:
    """SHA-256 of the fields' values: each its number of bytes, a colon and the value; a null is a dash."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _levels_up(size: Column) -> Column:
    """Levels between the nodes of a block and its top: a tree with few nodes is done before ``STEP`` levels."""
    done = F.when(size <= 1, 0)
    for level in range(1, STEP):
        done = done.when(size <= FANOUT**level, level)
    return done.otherwise(STEP)


def _top(nodes: Column, size: Column) -> Column:
    """The digest that a block comes down to."""
    def climb(level: Column, left: int) -> Column:
        if not left:
            return F.get(level, F.lit(0))
        return F.when(_levels_up(size) == STEP - left, F.get(level, F.lit(0))).otherwise(
            let(_parents(level), lambda above: climb(above, left - 1)))

    return climb(nodes, STEP)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: its stored nodes in order, ``BLOCK`` at most."""
    about = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", *about))).alias("nodes")))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every third level above them, until each tree has come down to one node."""
    levels = [leaves]
    while levels[-1].where("size > 1").take(1):
        below = _blocks(levels[-1].where("size > 1").select("tree", "place", "size", "node"))
        above = below.withColumn("node", _top(F.col("nodes.node"), F.col("size"))).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node")
        levels.append(stored(above, "manifest-level"))
    return levels


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Give the leaves of each tree their place by ``order`` and the size of their tree.  Ranges of leaves are sorted, not trees."""
    keys = ["tree", *order]
    dealt = stored(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "_tie")
                   .sortWithinPartitions(*keys).drop("_tie").withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_task", F.shiftright("_at", 33)), "manifest-order")
    sizes = stored(dealt.groupBy("tree").agg(F.count("*").alias("size")), "manifest-sizes")
    return stored(gapless_numbers(dealt, ["_task"], "_at", "place", ["tree"]).join(small_side(sizes), "tree").drop("_at", "_task"),
                  "manifest-leaves")


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots; the last table of each holds roots only."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def roots(self) -> DataFrame:
        """tree (the group's name), subroot, and root, the same in every row."""
        subroots = self.top[0].select(F.col("name").alias("tree"), F.col("node").alias("subroot"))
        return subroots.join(F.broadcast(self.top[-1].select(F.col("node").alias("root"))))


def group_name(group: str) -> Column:
    """A name without nulls that keeps the order of the groups, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def build(rows: DataFrame, key: str, group: str, leaf: str) -> Manifest:
    """The manifest of ``rows``, which hold a digest each in the column ``leaf``.

    Leaves of a group are in the order of ``key``, nulls first, then of their
    digests, so repeated keys and rows have a place each.  Rows without a group
    are a group, the first one.  Each row travels with its leaf, as the struct
    ``row``: leave long texts out.  An empty table has no root.
    """
    leaves = _numbered(rows.select(group_name(group).alias("tree"), F.col(leaf).alias("node"), F.struct("*").alias("row")),
                       f"row.`{key}`", "node")
    groups = _stored_levels(leaves)
    subroots = groups[0].where("size = 1").select("tree", "node")
    for level in groups[1:]:
        subroots = subroots.union(level.where("size = 1").select("tree", "node"))
    top = _numbered(subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("name")), "name")
    return Manifest(groups, _stored_levels(top))


def _siblings(nodes: Column, at: Column) -> Column:
    """The digests beside one node in its run of ``FANOUT``, those before it and those after it."""
    first, inside = F.floor(at / FANOUT).cast("int") * FANOUT, at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, first + 1, inside), "").alias("before"),
                    F.array_join(F.slice(nodes, first + inside + 2, FANOUT - 1 - inside), "").alias("after"))


def _with_steps(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node with its way to the top: its siblings within its block, then the steps of the block's own node.

    ``above`` (tree, place, steps) is joined to whole blocks, before they are taken apart.
    """
    def ways(level: Column) -> Column:
        def climb(levels: list[Column]) -> Column:
            if len(levels) < STEP:
                return let(_parents(levels[-1]), lambda up: climb([*levels, up]))
            own = lambda i: F.array(*[_siblings(l, F.floor(i / FANOUT**t).cast("int")) for t, l in enumerate(levels)])
            return F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.concat(
                F.slice(own(i), F.lit(1), _levels_up(F.col("size"))), F.coalesce("steps", F.array())).alias("steps")))

        return climb([level])

    blocks = _blocks(nodes).join(above.withColumnRenamed("place", "block"), ["tree", "block"], "left")
    each = blocks.select("tree", "size", F.explode(let(F.col("nodes.node"), ways)).alias("way"))
    return each.select("tree", "size", "way.node.*", "way.steps")


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Steps for the lowest of ``levels``; ``above`` has the steps that follow a whole tree."""
    for number, level in reversed(list(enumerate(levels))):
        roots = level.where("size = 1").select("tree").join(above, "tree").select("tree", F.lit(0).cast("long").alias("place"), "steps")
        higher = roots if number == len(levels) - 1 else found.select("tree", "place", "steps").union(roots)
        found = _with_steps(level, higher)
        if number:
            found = stored(found.select("tree", "place", "steps"), "manifest-steps")
    return found


def proofs(manifest: Manifest) -> DataFrame:
    """tree, row, node (the leaf) and ``steps`` of every leaf: for each level up to the root, the digests before and after its own."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    spark = manifest.top[0].sparkSession
    top = _proofs(manifest.top, spark.range(1).select(F.lit("").alias("tree"), none.alias("steps")))
    return _proofs(manifest.groups, top.select(F.col("name").alias("tree"), "steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by its steps; the dataset's own root only if the leaf is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest for a whole proof: of all siblings, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
