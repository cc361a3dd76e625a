"""Merkle manifest of a table: one digest that vouches for every record.

Records are the leaves.  Those of a group form a tree of their own, whose top
digest is the group's subroot, and the subroots form the tree of the whole table.
On every level a node joins the nodes at its computed sibling places, and the first
node of each run then emits the parent.  Each level is so a few equijoins
on keys of their own, however large one group is; only digests move, never texts.

Going down again, every record gets its path: the digests beside it on each level,
from which anyone who holds the record can work out the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import materialize, stored

PATH_TYPE = "array<struct<left:binary,right:binary>>"

# The driver holds a copy of every table that Spark broadcasts, and each level is
# joined several times, so only levels with up to so many nodes may be broadcast.
SMALL_LEVEL = 3000


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record, as bytes.  Every field counts with its length, and NULL
    differs from all values, so records with other fields have another digest."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        sized = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digest: Column | str) -> Column:
    """Bytes as lower-case hex digits, the form in which digests are hashed."""
    return F.lower(F.hex(digest))


def sibling_place(place: Column, step: int, arity: int) -> Column:
    """Place of the node that is ``step`` further in the same run of ``arity``
    nodes, going round at its end."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + step) % arity


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``tree`` by ``order``, and
    ``total``, how many the tree has.  Rows are dealt out by ranges, so a large tree
    takes many tasks; one row for each tree and task links the ranges up."""
    dealt = materialize(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order))
    dealt = dealt.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    whole = Window.partitionBy(tree)
    ranges = dealt.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    ranges = ranges.select(
        tree,
        "_part",
        (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("total"),
    )
    return dealt.join(ranges, [tree, "_part"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "total")


def _with_siblings(nodes: DataFrame, arity: int, small: bool) -> DataFrame:
    """``nodes`` with ``left`` and ``right``: the digests before and after each in its run."""
    none = F.unhex(F.lit(""))
    slot = F.col("place") % arity
    left, right = [none], [none]
    linked = nodes
    for step in range(1, arity):
        others = nodes.select("tree", F.col("place").alias("_place"), F.col("digest").alias(f"_digest{step}"))
        others = others if small else others.hint("merge")
        linked = linked.withColumn("_place", sibling_place(F.col("place"), step, arity)).join(others, ["tree", "_place"], "left").drop("_place")
        # Those found by going round the end of the run come before the node.
        found = F.coalesce(f"_digest{step}", none)
        left.append(F.when(slot + step >= arity, found).otherwise(none))
        right.append(F.when(slot + step < arity, found).otherwise(none))
    return linked.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees of ``nodes`` (``tree, place, total, digest``), and
    their tops: ``tree, digest, height``."""
    largest, count = nodes.agg(F.coalesce(F.max("total"), F.lit(1)), F.count(F.lit(1))).first()
    levels: list[DataFrame] = []
    tops = nodes.where("total = 1").select("tree", "digest", F.lit(0).alias("height"))
    while largest > 1:
        linked = stored(_with_siblings(nodes.where("total > 1"), arity, count <= SMALL_LEVEL))
        levels.append(linked)
        count = linked.where(F.col("place") % arity == 0).count()
        nodes = linked.where(F.col("place") % arity == 0).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("total") / arity).alias("total"),
            F.unhex(F.sha2(as_text(F.concat("digest", "right")), 256)).alias("digest"),
        )
        tops = tops.union(nodes.where("total = 1").select("tree", "digest", F.lit(len(levels))))
        largest = -(-largest // arity)
    return levels, tops


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int, carried: list[str]) -> DataFrame:
    """``nodes`` with ``path`` and the ``carried`` columns, handed down from ``tops``
    (``tree, height, path`` and those columns)."""

    def starting(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("_parent"), "path", *carried)

    above = starting(len(levels))
    for height in reversed(range(len(levels))):
        own = levels[height].withColumn("_parent", F.floor(F.col("place") / arity))
        own = own if above.count() <= SMALL_LEVEL else own.hint("merge")
        kept = nodes.columns if height == 0 else ["tree", "place"]
        beside = F.array(F.struct("left", "right"))
        below = own.join(above.withColumnRenamed("path", "_above"), ["tree", "_parent"]).select(
            *kept, F.concat(beside, "_above").cast(PATH_TYPE).alias("path"), *carried
        )
        if height:
            above = stored(below.withColumnRenamed("place", "_parent").unionByName(starting(height)))
    alone = nodes.where("total = 1").join(starting(0).drop("_parent"), "tree")
    return below.unionByName(alone) if levels else alone


def merkle_manifest(
    docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "source", key: str = "doc_id", arity: int = 3
) -> DataFrame:
    """For every record of ``docs`` its ``key``, ``leaf`` digest, the ``subroot`` of
    its group, the ``root`` of the table and the ``path`` between: ``left`` and
    ``right`` digests for each level, leaf first.

    Records of a group follow each other by ``key``, NULL first, then by digest, so
    rows that repeat a key have a settled order; groups follow by name, byte by
    byte, NULL first.  While a tree has several nodes, each ``arity`` neighbours
    become one.  Digests are bytes.  Other columns play no part; an empty table
    gives no rows.
    """
    name = F.col(group).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), name), F.lit("")).alias("tree"), F.col(key).alias("key"), record_digest(*fields).alias("digest")
    )
    leaves = stored(numbered(stored(leaves), "tree", ["key", "digest"]))
    levels, tops = _climb(leaves, arity)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest", F.col("height").alias("own_height"))
    groups = stored(numbered(stored(groups), "tree", ["member"]))
    group_levels, root = _climb(groups, arity)
    root = root.select("tree", "height", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("root"))
    placed = _descend(groups, group_levels, root, arity, ["root"])
    placed = placed.select(F.col("member").alias("tree"), F.col("own_height").alias("height"), "path", F.col("digest").alias("subroot"), "root")
    found = _descend(leaves, levels, stored(placed), arity, ["subroot", "root"])
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: Column | str) -> Column:
    """One digest, as text, of all digests on a path."""
    beside = F.transform(path, lambda level: as_text(F.concat(level["left"], level["right"])))
    return F.sha2(F.array_join(beside, ""), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root, as text, that ``leaf`` and the digests on its ``path`` give."""
    return F.aggregate(
        path, as_text(leaf), lambda below, level: F.sha2(F.concat(as_text(level["left"]), below, as_text(level["right"])), 256)
    )


def verify(
    copy: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id"
) -> DataFrame:
    """Check the records of ``copy`` against a ``manifest``: its rows with
    ``folded_root``, the root that the copy's record leads to, and ``verified``,
    whether that is the root.  Records that the copy lacks are not verified and have
    a NULL root; those that the manifest lacks are not returned.  Keys should be
    unique: each copy of a repeated key is checked in each of its places."""
    held = copy.select(F.col(key).alias("_key"), record_digest(*fields).alias("_held"))
    checked = manifest.join(held, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("folded_root", folded_root("_held", "path"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == as_text("root"), F.lit(False))).drop("_key", "_held")
