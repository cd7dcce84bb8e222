"""A Merkle manifest of a table: one digest for all of it, and a short proof for every row.

Every row becomes a leaf digest. The rows of one source, in the order of their ids, are the
leaves of a tree: each run of ``fanout`` neighbours becomes one parent, until one node is left.
These subroots, in the order of their sources, form a tree of their own with the table's root
on top. Whoever holds the root can check one row with the siblings on its way up, without
seeing the rest.

Every level is one aggregation. Conditional aggregates spread the children of a parent into
``fanout`` columns; the parent's digest is that of all columns together, and a child's siblings
are the columns other than its own. On the way back down each level joins the one above. A
parent has at most ``fanout`` children, so a source with a third of all rows spreads like any
other. Positions come from a sort by ranges of (source, id), never from a window over a source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, written

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*values: Column) -> Column:
    """A row's digest: for each value its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0, within ``tree``) and ``size`` (the rows of the tree).

    Rows are sorted by ranges, so a range holds a share of all rows whatever their trees are.
    A row's position is its place in its range, and the tree's rows in earlier ranges. The
    sorted rows are written, as sampling would choose other ranges when run again.
    """
    keys = ["tree", *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(ranges.withColumn("_row", F.monotonically_increasing_id()), "merkle-sorted")
    # The number of a row's range is in the upper bits.
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    counts = placed.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range")) - F.col("_rows") - F.col("_first")
    starts = counts.select("tree", "_range", before.alias("_before"), F.sum("_rows").over(tree).alias("size"))
    located = placed.join(starts, ["tree", "_range"]).withColumn("position", F.col("_row") + F.col("_before"))
    return located.drop("_row", "_range", "_before")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The leaves and all levels above them; in the last one every tree has one node.

    A tree that is done earlier hands its root up unchanged.
    """
    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 1
    while size > 1:
        slot = F.col("position") % fanout
        slots = [F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
        parents = levels[-1].groupBy("tree", F.floor(F.col("position") / fanout).alias("position"), "size").agg(*slots)
        together = digest(*[F.col(f"slot{i}") for i in range(fanout)])
        parents = parents.withColumn("digest", F.when(F.col("size") == 1, F.col("slot0")).otherwise(together))
        levels.append(written(parents.withColumn("size", F.ceil(F.col("size") / fanout)), "merkle-level"))
        size = -(-size // fanout)
    return levels


def _joined(children: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """The children with what their parents know, and their own siblings in front of ``path``."""
    slots = [F.col(f"slot{i}").alias(f"_slot{i}") for i in range(fanout)]
    above = parents.select("tree", F.col("position").alias("_parent"), *slots, F.col("path").alias("_path"), "subroot", "root")
    slot = F.col("position") % fanout
    left = F.concat_ws("", *[F.when(slot > i, F.col(f"_slot{i}")) for i in range(fanout)])
    right = F.concat_ws("", *[F.when(slot < i, F.col(f"_slot{i}")) for i in range(fanout)])
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    path = F.when(F.col("size") == 1, F.col("_path")).otherwise(F.concat(step, "_path"))
    below = children.withColumn("_parent", F.floor(F.col("position") / fanout)).join(above, ["tree", "_parent"])
    return below.withColumn("path", path).select(*children.columns, "path", "subroot", "root")


def _down(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their paths, given the last level's ``path``, ``subroot`` and ``root``."""
    return reduce(lambda parents, children: _joined(children, parents, fanout), reversed(levels[:-1]), tops)


def manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", order: str = "doc_id",
    carried: dict[str, Column] | None = None, fanout: int = FANOUT,
) -> DataFrame:
    """Per row of ``docs``: ``order, leaf, subroot, root, path``, and the ``carried`` columns.

    ``path`` has a step for each level from the leaf to the root: the siblings' digests to the
    ``left`` and to the ``right``. A null group is a group of its own, before all others; groups
    are in the order of their UTF-8 bytes. Rows without an id come first in their group, and
    equal ids are in the order of their digests, so repeated rows each have their place. Columns
    that are not named play no part. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    extra = F.struct(F.lit(0).alias("_"), *[column.alias(name) for name, column in (carried or {}).items()])
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("id"), leaf_digest(*map(F.col, fields)).alias("digest"), extra.alias("extra"))
    levels = _levels(_numbered(written(leaves, "merkle-leaves"), ["id", "digest"]), fanout)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _levels(_numbered(subroots, ["name"]), fanout)
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    root = upper[-1].withColumns({"path": no_steps, "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    tops = _down(upper, root, fanout).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    proved = _down(levels, levels[-1].join(tops, "tree"), fanout)
    return proved.select(F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path", "extra.*").drop("_")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy that lost its line ends.

    Half of the documents, chosen by a checksum of their ids, are checked as that copy has
    them: those whose text had a line end no longer lead to the root.
    """
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(chosen, F.translate("text", "\n", "")).otherwise(F.col("text"))
    seen = leaf_digest(*[copied if name == "text" else F.col(name) for name in FIELDS])
    proofs = manifest(read_corpus(spark, folder, "documents"), carried={"seen": seen})
    checked = proofs.withColumn("folded_root", folded(F.col("seen"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
