"""The trie of conversation prefixes: what could be computed once for conversations that start alike.

Conversations are given as the first turns of one stored conversation, followed
by the last turns of another. Their texts are never put together: each turn has
a fingerprint in a monoid, ``x -> m x + a`` modulo a prime, so a prefix's
fingerprint is that of its head combined with that of its own turns. Prefixes of equal depth and
fingerprint are a node of the trie, once the stored turns that they end in, and
their parents, are seen to be equal.

Everything about a node is a sum over the conversations below it, so no level
waits for another. The conversation with the smallest id owns a node; it owns
all further nodes of its own path too, so each node counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockledger.session import cut_lineage

PRIME = (1 << 127) - 1
HALF = 16
NOTHING = (1).to_bytes(HALF, "big") + bytes(HALF)
# Characters of a text that order turns of the same number and role.
ORDER_CHARS = 64


def _pair(mark: bytes) -> tuple[int, int]:
    return int.from_bytes(mark[:HALF], "big"), int.from_bytes(mark[HALF:], "big")


def _mark(m: int, a: int) -> bytes:
    return m.to_bytes(HALF, "big") + a.to_bytes(HALF, "big")


def combine(left: bytes, right: bytes, prime: int = PRIME) -> bytes:
    """The fingerprint of the turns of ``left`` followed by those of ``right``."""
    (m, a), (n, b) = _pair(left), _pair(right)
    return _mark(m * n % prime, (a * n + b) % prime)


def turn_mark(digest: bytes, salt: int, prime: int = PRIME) -> bytes:
    """The fingerprint of one turn; each ``salt`` gives others."""
    m, a = _pair(hashlib.sha256(digest + salt.to_bytes(8, "big")).digest())
    return _mark(m % (prime - 2) + 2, a % prime)


def stored_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Each planned or stored turn's ``place`` from 1, its digest and its text's size; no texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    slim = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, ORDER_CHARS).alias("begin"),
                        digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "begin", "digest")
    own = plan.select("conv_id", F.col("head_turns").alias("skipped"))
    return (slim.join(own, "conv_id", "left").withColumn("place", F.row_number().over(order))
            .select("conv_id", "place", F.coalesce("skipped", F.lit(0)).cast("int").alias("skipped"), "digest", "n_bytes"))


def _running(salt: int, prime: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to sorted turns the fingerprints of all turns so far and of those after the skipped ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, prefix, own = None, NOTHING, NOTHING
        for batch in batches:
            prefixes, owns = [], []
            for conv, place, skipped, digest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "skipped", "digest"))):
                if conv != now:
                    now, prefix, own = conv, NOTHING, NOTHING
                mark = turn_mark(digest, salt, prime)
                prefix = combine(prefix, mark, prime)
                if place > skipped:
                    own = combine(own, mark, prime)
                prefixes.append(prefix)
                owns.append(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefixes, pa.binary()), pa.array(owns, pa.binary())],
                                             names=[*batch.schema.names, "prefix", "own"])

    return run


def _combined(prime: int):
    @F.arrow_udf("binary")
    def both(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(lambda a, b: combine(a, b, prime), left.to_pylist(), right.to_pylist()), pa.binary())

    return both


def prefixes(stored: DataFrame, plan: DataFrame, salt: int = 0, prime: int = PRIME) -> DataFrame:
    """Every prefix of every planned conversation: its ``mark``, its ``parent``'s, and a reference to its last turn.

    ``so_far`` are the bytes of its texts and ``length`` the conversation's number of turns.
    """
    columns = T.StructType([*stored.schema, T.StructField("prefix", T.BinaryType()), T.StructField("own", T.BinaryType())])
    marked = cut_lineage(stored.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_running(salt, prime), columns))
    heads = (plan.join(marked.withColumnRenamed("conv_id", "head_of"), "head_of").where("place <= head_turns")
             .select("conv_id", F.col("place").alias("depth"), F.col("prefix").alias("mark"), "digest", "n_bytes"))
    ends = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "mark")).alias("head"))
    tails = (marked.where("place > skipped").join(plan.select("conv_id"), "conv_id").join(ends, "conv_id", "left")
             .select("conv_id", (F.coalesce("head.depth", F.lit(0)) + F.col("place") - F.col("skipped")).alias("depth"),
                     _combined(prime)(F.coalesce("head.mark", F.lit(NOTHING)), "own").alias("mark"), "digest", "n_bytes"))
    roots = plan.select("conv_id", F.lit(0).alias("depth"), F.lit(NOTHING).alias("mark"), F.lit(b"").alias("digest"),
                        F.lit(0).cast("long").alias("n_bytes"))
    conversation = Window.partitionBy("conv_id")
    path = conversation.orderBy("depth")
    return roots.unionByName(heads).unionByName(tails).select(
        "*", F.coalesce(F.lag("mark").over(path), F.lit(b"")).alias("parent"), F.sum("n_bytes").over(path).alias("so_far"),
        F.max("depth").over(conversation).alias("length"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest for all ids of a node, taken from its sorted parts as they come."""
    now, digest = None, None
    for batch in batches:
        done = []
        for depth, mark, ids in zip(*(batch.column(c) for c in ("depth", "mark", "ids"))):
            node = depth.as_py(), mark.as_py()
            if node == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield _ends(done)
    if now:
        yield _ends([(*now, digest.hexdigest())])


def _ends(rows: list[tuple[int, bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("depth", "mark", "ends_sha256"), row)) for row in rows],
                                      pa.schema([("depth", pa.int32()), ("mark", pa.binary()), ("ends_sha256", pa.string())]))


def ended_here(members: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order, joined by commas.

    Ids are sorted over all tasks. Each task joins those of a node in its range to one text, so
    that a node where very many end gives few rows to the task that takes its digest.
    """
    ranges = cut_lineage(members.where("depth = length").select("depth", "mark", "conv_id")
                         .repartitionByRange("depth", "mark", "conv_id").withColumn("part", F.spark_partition_id()))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (ranges.groupBy("depth", "mark", "part").agg(ids.alias("ids")).repartition("depth", "mark")
            .sortWithinPartitions("depth", "mark", "part").mapInArrow(_digests, "depth int, mark binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, plan: DataFrame, prime: int = PRIME) -> DataFrame:
    """The trie of the planned conversations, a row per node.

    ``plan`` has one row per conversation: ``conv_id``; ``head_of``, the stored
    conversation whose first ``head_turns`` turns it starts with, all if there
    are fewer and none if it isn't stored; its own turns follow, without
    their first ``head_turns``. Turns are ordered by ``turn``, null first, then
    by role and text; a null role or text counts as empty, and repeated rows are
    turns of their own. Plan rows without a conv_id are left out. No plan gives no nodes.

    A node has its smallest member's ``conv_id``, its ``depth``, its parent's
    conv_id, its numbers of members, children and childless nodes below, the
    ``saved_tokens`` (text bytes that its subtree's conversations share), and the digest of the ids that end there.
    """
    plan = plan.where("conv_id is not null").select("conv_id", "head_of", F.col("head_turns").cast("int").alias("head_turns"))
    stored = cut_lineage(stored_turns(turns, plan))
    for salt in count():
        members = cut_lineage(prefixes(stored, plan, salt, prime))
        owners = cut_lineage(members.groupBy("depth", "mark").agg(
            F.min("conv_id").alias("owner"), F.max("length").alias("deepest"),
            ((F.min("digest") != F.max("digest")) | (F.min("parent") != F.max("parent"))).alias("mixed")))
        # Prefixes that differ but share a fingerprint are all but impossible; if there are any, all get new ones.
        if owners.where("mixed").isEmpty():
            break
    owned = owners.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("first_own"), F.max(F.col("deepest") == F.col("depth")).alias("is_leaf"))
    shared = F.max(F.when(F.col("depth") < F.coalesce("first_own", F.col("length") + 1), F.col("so_far"))).over(Window.partitionBy("conv_id"))
    saved = F.greatest(F.coalesce(shared, F.lit(0)) - F.col("so_far") + F.col("n_bytes"), F.lit(0))
    nodes = (members.join(owned, "conv_id", "left").withColumn("saved", F.when(F.col("depth") < F.coalesce("first_own", F.col("length") + 1), saved))
             .groupBy("depth", "mark").agg(
                 F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
                 F.count_if((F.col("depth") < F.col("length")) & (F.col("first_own") <= F.col("depth") + 1)).alias("n_children"),
                 F.count_if("is_leaf").alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")))
    # Written first, so that Spark may split the rows of a parent with very many children.
    nodes = cut_lineage(nodes.join(ended_here(members), ["depth", "mark"], "left"))
    parents = owners.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "parent"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
