"""A Merkle manifest of a dataset: one root for all rows, and a proof for each row.

The rows of a source are the leaves of its tree, in the order of their ids, and
the sources' roots are the leaves of the tree above. Every three neighbours, or
what is left of them, are hashed into their parent.

A tree is built in aligned blocks of 3^5 nodes. A block keeps each of its levels
as one text of joined hex digests: fixed-width substrings are hashed into the
next level, and what flanks a node in its run is its part of a proof. The
blocks' own roots are the nodes of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockledger.plans.blocks import sent_if_small
from blockledger.session import cut_lineage

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
DIGITS = 64
RUN = 3
BLOCK_LEVELS = 5
BLOCK = RUN ** BLOCK_LEVELS


def leaf(**changed: Column) -> Column:
    """The digest of a row's fields, those in ``changed`` with other values. Lengths keep neighbours apart."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their ``tree``, by the columns ``order``, and the tree's ``total``.

    Rows are sorted into ranges over all tasks, numbered in each range and
    moved on by the ranges before it, so a large tree is never in one task.
    """
    ranges = cut_lineage(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
             .select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1 + F.col("before")
    return ranges.join(sizes, ["tree", "part"]).withColumn("place", place).drop("part", "before")


def _parents(level: Column) -> Column:
    """A level's digests, joined, from those of the level below."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGITS)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN * DIGITS + 1, F.lit(RUN * DIGITS)), 256)), "")


def _flanks(level: Column, place: Column) -> Column:
    """The digests before and after a node in its run."""
    run = F.substring(level, (F.floor(place / RUN) * RUN * DIGITS + 1).cast("int"), F.lit(RUN * DIGITS))
    own = (place % RUN * DIGITS).cast("int")
    return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + DIGITS + 1, F.lit(RUN * DIGITS)).alias("right"))


def climb(nodes: DataFrame) -> DataFrame:
    """Each node's way up its tree: ``path``, what is beside it on every level, and the tree's ``top``.

    ``nodes`` has ``tree``, ``place``, ``total`` and ``node``, a digest, and may
    have other small columns, which are kept.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "place", "total")]
    number = F.floor(F.col("place") / BLOCK)
    members = F.array_sort(F.collect_list(F.struct("place", *kept)))
    # A tree of several blocks has many nodes on each level of theirs, so that even a block's last single node is hashed.
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(F.array_join("members.node", "")),
        lambda done, _: F.when((F.col("total") > BLOCK) | (F.length(F.element_at(done, -1)) > DIGITS),
                               F.concat(done, F.array(_parents(F.element_at(done, -1))))).otherwise(done))
    blocks = cut_lineage(nodes.groupBy("tree", number.alias("block")).agg(F.first("total").alias("total"), members.alias("members"))
                         .select("*", levels.alias("levels")))
    top = F.element_at("levels", -1)
    above = blocks.where(F.col("total") > BLOCK).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), top.alias("node"))
    blocks = blocks.select("tree", "block", "members", "levels", top.alias("top"))
    if above.isEmpty():
        blocks = blocks.withColumn("rest", F.array().cast("array<struct<left:string,right:string>>"))
    else:
        higher = climb(above).select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), F.col("top").alias("higher"))
        blocks = (blocks.join(higher, ["tree", "block"], "left")
                  .withColumn("top", F.coalesce("higher", "top")).withColumn("rest", F.coalesce("rest", F.array())))
    inside = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, up: _flanks(
        level, F.floor(F.col("member.place") % BLOCK / F.pow(F.lit(RUN), up))))
    return (blocks.select("tree", "levels", "rest", "top", F.explode("members").alias("member"))
            .select("tree", "member.*", F.concat(inside, "rest").alias("path"), "top"))


def manifest(leaves: DataFrame) -> DataFrame:
    """Each leaf with its source's ``subroot``, the dataset's ``root`` and the ``path`` between them.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, and may have other small
    columns, which are kept. Leaves ascend by doc_id, null first, and then by
    digest, so repeated rows are leaves of their own. The source null comes
    before all others. No leaves give no rows.
    """
    # A text that sorts as the source does, null first, and is never null itself.
    named = cut_lineage(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    rows = cut_lineage(climb(numbered(named, "doc_id", "leaf").withColumn("node", F.col("leaf"))))
    sources = numbered(rows.groupBy(F.col("tree").alias("name")).agg(F.first("top").alias("node")).withColumn("tree", F.lit("")), "name")
    upper = sent_if_small(climb(sources).select(F.col("name").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root")))
    return rows.join(upper, "tree").select(
        *leaves.columns, F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))


def proof_text(path: Column) -> Column:
    """All digests of a path, from the leaf's neighbours up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path: the dataset's own if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))
