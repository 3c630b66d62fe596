"""A Merkle manifest of a dataset: one digest stands for all rows, and a short proof for each of them.

Rows are leaves of one tree per group. Every ``FANOUT`` neighbours are hashed into a parent, level by
level, until a group has one digest; these are hashed into the root in the same way. The levels are
stored as rows linked to their parents, so a recursive query climbs from any row to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored

FANOUT = 8
BYTES = 32
#: The tree above all groups. A group's own tree is named "" for null, else "=" and its value.
TOP = "top"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, run, up, folded, path FROM {runs}
  UNION ALL
  SELECT c.tree, c.run, n.up,
    transform(c.folded, f -> unhex(sha2(lower(hex(overlay(n.children PLACING f FROM 32 * c.up.place + 1))), 256))),
    concat(c.path, left(n.children, 32 * c.up.place), substr(n.children, 32 * c.up.place + 33))
  FROM climb c JOIN {nodes} n ON c.up.node = n.node
)
SELECT tree, run, folded, path FROM climb WHERE up IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the rows with their places, ``nodes`` the levels above, ``groups`` one digest per group."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values as 64 hex digits; lengths go in too, so no two rows read alike."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def joint_digest(digests: Column) -> Column:
    """The digest, as bytes, of the hex digits of digests that are given as bytes, end to end."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _end_to_end(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda before, digest: F.concat(before, digest))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in their ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted over the cluster and only each partition's counts are added up, so one tree may
    hold any share of them.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "sorted")
    counts = ranged.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranged.join(starts, ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift"))
    return placed.drop("part", "line", "shift")


def _above(level: Column, at: Column, tree: Column) -> Column:
    """A node's link: the node above it, and the place among that one's children."""
    node = F.struct(tree.alias("tree"), (level + 1).cast("int").alias("level"), F.floor(at / FANOUT).alias("at"))
    return F.struct(node.alias("node"), (at % FANOUT).cast("int").alias("place"))


def _levels(below: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``(tree, at, size, digest)``, and the last digest of each tree."""
    levels, tops = [], below.filter("size = 1").select("tree", "digest")
    left = below.agg(F.max("size")).first()[0] or 0
    while left > 1:
        runs = below.filter("size > 1").groupBy("tree", "size", F.floor(F.col("at") / FANOUT).alias("up"))
        joined = _end_to_end(F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"])
        below = runs.agg(joined.alias("children")).select(
            "tree",
            F.lit(len(levels) + 1).alias("level"),
            F.col("up").alias("at"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            "children",
            joint_digest(F.col("children")).alias("digest"),
        )
        below = stored(below, "manifest-level")
        levels.append(below)
        tops = tops.union(below.filter("size = 1").select("tree", "digest"))
        left = -(-left // FANOUT)
    return levels, tops


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Hash ``rows`` into a tree for each value of ``group``, ascending by ``order``, and these into one root.

    ``digest`` names the column of the rows' own digests, in hex. Rows without a group are one group,
    the first; rows without an ``order`` come first in theirs, and rows equal in it ascend by digest.
    All columns stay with the rows, whatever their names. A table without rows has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keyed = rows.select(
        tree.alias("tree"), F.col(order).alias("key"), F.unhex(digest).alias("digest"), F.struct(*rows.columns).alias("row")
    )
    leaves = stored(numbered(stored(keyed, "manifest-rows"), "key", "digest"), "manifest-leaves")
    levels, tops = _levels(leaves.select("tree", "at", "size", "digest"))
    groups = numbered(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    groups = stored(groups, "manifest-groups")
    upper, root = _levels(groups.select("tree", "at", "size", "digest"))

    # A group's last node hangs in the tree of groups, unless there is just one group.
    hook = F.when(F.col("size") > 1, _above(F.lit(0), F.col("at"), F.lit(TOP)))
    hooks = groups.select("name", "digest", hook.alias("hook"))
    own = F.struct("tree", "level", "at").alias("node")
    link = _above(F.col("level"), F.col("at"), F.col("tree")).alias("up")
    nodes = [leaves.limit(0).select("tree", F.lit(0).alias("level"), "at", "size", F.col("digest").alias("children"))]
    nodes = reduce(DataFrame.union, nodes + [x.drop("digest") for x in levels + upper])
    last = nodes.filter("size = 1").join(hooks, F.col("tree") == F.col("name"), "left")
    linked = nodes.filter("size > 1").select(own, "children", link).union(last.select(own, "children", "hook"))
    found = root.first()
    return Manifest(
        leaves, stored(linked, "manifest-nodes"), hooks, found["digest"].hex() if found else None
    )


def prove(manifest: Manifest, claimed: str) -> DataFrame:
    """Climb from every row to the root, folding the digest in its column ``claimed`` instead of its own.

    Returns ``row`` with all its columns, ``subroot`` (its group's digest), ``proof`` (the bytes of all
    siblings on the way up, left to right) and ``folded`` (the root that the claimed digest leads to; it is
    the manifest's unless the row was changed). Neighbours share their way, so each run of them climbs as
    one row that folds its members side by side. A null claim folds to null.
    """
    spark = manifest.leaves.sparkSession
    run = F.floor(F.col("at") / FANOUT)
    members = F.sort_array(F.collect_list(F.struct("at", "digest", F.unhex(F.col("row")[claimed]).alias("claim"))))
    runs = manifest.leaves.groupBy("tree", "size", run.alias("run")).agg(members.alias("members"))
    runs = runs.withColumn("path", _end_to_end(F.col("members.digest")))
    # The first step: every member has a place of its own.
    folded = F.transform(
        "members", lambda m, i: joint_digest(F.overlay(F.col("path"), m["claim"], i * BYTES + 1))
    )
    first = F.struct("tree", F.lit(1).alias("level"), F.col("run").alias("at"))
    inner = runs.filter("size > 1").join(manifest.nodes, F.col("node") == first)
    alone = runs.filter("size = 1").join(manifest.groups.select("name", "hook"), F.col("tree") == F.col("name"))
    start = inner.select("tree", "run", "up", folded.alias("folded"), "path").union(
        alone.select("tree", "run", "hook", F.col("members.claim"), "path")
    )
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # it counts the rows of all steps together
    try:
        ways = stored(spark.sql(CLIMB, runs=stored(start, "manifest-runs"), nodes=manifest.nodes), "manifest-ways")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    place = (F.col("at") % FANOUT).cast("int")
    siblings = F.concat(F.expr(f"left(path, {BYTES} * int(at % {FANOUT}))"), F.expr(f"substr(path, {BYTES} * int(at % {FANOUT}) + {BYTES + 1})"))
    climbed = manifest.leaves.withColumn("run", run).join(ways, ["tree", "run"])
    return climbed.join(manifest.groups.select("name", F.col("digest").alias("top")), F.col("tree") == F.col("name")).select(
        "row", F.lower(F.hex("top")).alias("subroot"), siblings.alias("proof"), F.lower(F.hex(F.get("folded", place))).alias("folded")
    )
