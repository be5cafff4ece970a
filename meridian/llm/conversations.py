"""A prefix tree of conversations: how far they share their opening turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.batches import settle

# The node of no turns. A node's name is an exclusive or over its turns, each hashed with its place.
ROOT = "named_struct('x', 0L, 'y', 0L)"


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its place ``depth`` and the node that it and all turns before it lead to.

    Texts are hashed before they are shuffled. Running aggregates name the
    nodes, so that a long conversation is never held as one value.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(half: str) -> Column:
        return F.col(f"node.{half}").bitwiseXOR(F.col(half)).alias(half)

    return (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv"), "turn", F.xxhash64(role, text).alias("x"),
                    F.xxhash64(F.lit(1), role, text).alias("y"), F.length(text).cast("long").alias("points"))
            .withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumn("node", F.struct(*[F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(h) for h in "xy"]))
            .withColumns({h: F.xxhash64("depth", h) for h in "xy"})
            .select("conv", "depth", "points", "node", F.struct(before("x"), before("y")).alias("parent")))


def list_digests(rows: DataFrame, key: str, number: str) -> DataFrame:
    """``key`` and ``digest``, the SHA-256 of its values of ``number``, in rising order and joined by commas.

    The sorted values stream through the hash, so a list of any length takes
    no memory.
    """
    schema = rows.select(key, F.lit("").alias("digest")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            # Runs of equal keys; a run may go on in the next batch.
            keys, values = batch.column(0).to_pylist(), batch.column(1).cast(pa.string()).to_pylist()
            cuts = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            done: list = []
            for start, end in zip(cuts, cuts[1:]):
                text = ",".join(values[start:end]).encode()
                if state is not None and keys[start] == current:
                    state.update(b"," + text)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = keys[start], hashlib.sha256(text)
            yield table(done, batch.schema.field(0).type)
        if state is not None:
            yield table([(current, state.hexdigest())], batch.schema.field(0).type)

    def table(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=[key, "digest"])

    return rows.select(key, number).repartition(key).sortWithinPartitions(key, number).mapInArrow(run, schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root of no turns on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may give
    more values of ``conv_id``, for conversations without turns. Turns are
    ordered by ``turn``, null first, and those of one ``turn`` by a hash of
    role and text; repeated rows are repeated turns. Null roles and texts
    count as empty, rows without ``conv_id`` are left out, other columns are
    not read. Without conversations there are no rows.

    * ``conv_id``: the smallest conversation that begins so, a member;
    * ``depth``: its number of turns; ``parent_conv_id``: the ``conv_id`` of
      the sequence without its last turn;
    * ``n_convs``: members; ``n_children``: sequences one turn longer;
      ``n_leaves``: sequences below or at it that nothing continues;
    * ``saved_tokens``: characters that need not be read again when members
      share their beginnings, of this node and all below it;
    * ``ends_sha256``: digest of the members that end here.

    Equal conversations are first collapsed into one sequence with a weight,
    so that a conversation with many copies is followed once.
    """
    paths = settle(_paths(turns))
    ids = turns.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null"))
    ends = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("length"))
    ends = settle(ids.distinct().join(ends, "conv", "left").select(
        "conv", F.coalesce("node", F.expr(ROOT)).alias("node"), F.coalesce("length", F.lit(0)).alias("length")))

    sequences = ends.groupBy("node", "length").agg(F.min("conv").alias("conv"), F.count("*").alias("weight"))
    shorter = paths.select(F.col("parent").alias("node")).distinct()        # what some conversation continues
    leaves = sequences.join(shorter, "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    weights = sequences.join(leaves, "conv", "left").select("conv", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    start = weights.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("points"),
                           F.expr(ROOT).alias("node"), F.lit(None).cast(paths.schema["node"].dataType).alias("parent"),
                           "weight", "leaf")
    followed = settle(paths.join(weights, "conv").unionByName(start))

    nodes = settle(followed.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("points").alias("points"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")))
    # A node's saving is booked on the path of its smallest member, then summed from the end of each path.
    own = nodes.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("points")).alias("saved"))
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (followed.select("conv", "depth", "node").join(own, ["conv", "depth"], "left")
             .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"), F.lit(0).alias("child")))
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(0).alias("saved"), F.lit(1).alias("child"))
    sums = saved.unionByName(children).groupBy("node").agg(F.sum("saved").alias("saved_tokens"),
                                                           F.sum("child").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(list_digests(ends, "node", "conv"), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
