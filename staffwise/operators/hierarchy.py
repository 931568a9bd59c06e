"""Following reporting lines to the top of each chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.sources.catalog import checkpoint_root


def chain_tops(parents: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """For each node, the root its parent chain reaches and the number of steps.

    ``parents`` has one row per node id and its parent id.  A node is a root
    when its parent is NULL, 0, itself, or no node.  Nodes whose chain enters
    a cycle get NULL ``top`` and ``depth``.

    Pointer jumping: every round replaces each unresolved node's pointer by
    its pointer's pointer, doubling the distance covered, so a chain of depth
    d is resolved in about log2(d) rounds of one distributed join each.  Depths
    along a chain are contiguous, so a round that resolves no node proves that
    every node still open leads into a cycle.  Each round writes only the nodes
    still open to the shared checkpoint folder, which keeps the lineage short,
    lets a lost executor recompute from the last round only, and lets adaptive
    execution split a manager with very many reports.

    Returns columns ``id_col``, ``top`` (same type as the id) and ``depth`` (int).
    """
    checkpoint_root(parents.sparkSession)
    nodes = parents.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).checkpoint()
    ids = nodes.select(F.col("id").alias("pid"))
    is_root = F.col("parent").isNull() | (F.col("parent") == 0) | (F.col("parent") == F.col("id")) | F.col("pid").isNull()
    state = (
        nodes.join(ids, F.col("parent") == F.col("pid"), "left")
        .select("id", "parent", is_root.alias("done"))
        .select(
            "id",
            F.when(F.col("done"), F.col("id")).otherwise(F.col("parent")).alias("anc"),
            F.when(F.col("done"), 0).otherwise(1).alias("dist"),
            "done",
        )
        .checkpoint()
    )
    resolved, waiting = state.where("done"), state.where("NOT done")
    while not waiting.isEmpty():
        pointers = resolved.unionByName(waiting).select(
            F.col("id").alias("anc"),
            F.col("anc").alias("next_anc"),
            F.col("dist").alias("next_dist"),
            "done",
        )
        stepped = (
            waiting.drop("done")
            .join(pointers, "anc")
            .select("id", F.col("next_anc").alias("anc"), (F.col("dist") + F.col("next_dist")).alias("dist"), "done")
            .checkpoint()
        )
        reached = stepped.where("done")
        if reached.isEmpty():
            break
        resolved, waiting = resolved.unionByName(reached), stepped.where("NOT done")
    return resolved.unionByName(waiting).select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("anc")).alias("top"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def subtree_spans(parents: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """For every node with children whose chain reaches a root: its direct
    children, all descendants, and the number of levels below it.

    Chains are resolved first (``chain_tops``); nodes in or leading into a
    cycle are left out, and no resolved node can have such a descendant.
    Totals then grow by doubling: once every node knows its descendants less
    than s levels below, each node hands its own total, plus itself, to its
    ancestor s levels up, which then knows those less than 2s levels below.  A
    hierarchy of d levels takes about log2(d) rounds.  Only nodes that still
    have an ancestor that far up take part, and totals are kept for nodes with
    children only.

    Returns ``id_col``, ``direct`` (bigint), ``total`` (bigint) and ``levels`` (int).
    """
    tops = chain_tops(parents, id_col=id_col, parent_col=parent_col)
    pointers = (
        tops.where("top IS NOT NULL AND depth > 0")
        .join(parents.select(id_col, parent_col), id_col)
        .select(F.col(id_col).alias("id"), F.col(parent_col).alias("above"))
        .checkpoint()
    )
    one = F.count(F.lit(1))
    spans = (
        pointers.groupBy(F.col("above").alias("id"))
        .agg(one.alias("direct"), one.alias("total"), F.lit(1).alias("levels"))
        .checkpoint()
    )
    step = 1
    while True:
        further = pointers.select(F.col("id").alias("above"), F.col("above").alias("next"))
        pointers = pointers.join(further, "above").select("id", F.col("next").alias("above")).checkpoint()
        step *= 2
        if pointers.isEmpty():
            return spans.withColumnRenamed("id", id_col)
        handed = pointers.join(spans, "id", "left").select(
            F.col("above").alias("id"),
            F.lit(0).cast("bigint").alias("direct"),
            (F.coalesce("total", F.lit(0)) + 1).alias("total"),
            (F.coalesce("levels", F.lit(0)) + step).alias("levels"),
        )
        spans = (
            spans.unionByName(handed)
            .groupBy("id")
            .agg(F.max("direct").alias("direct"), F.sum("total").alias("total"), F.max("levels").alias("levels"))
            .checkpoint()
        )
