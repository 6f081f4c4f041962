"""Traversals of a forest stored as an adjacency list: ``node`` and ``parent`` columns, with one row per node.

The forest may have any depth and width, missing parents and cycles. All traversals use pointer jumping (Wyllie, "The
Complexity of Parallel Computations", 1979): every node holds a pointer ``up`` to an ancestor, and each pass follows
these pointers a few times, multiplying the distance they span. The number of passes is logarithmic in the depth. Each
node stays a single row, so the transitive closure is never built and no tree has to fit in one task. Every pass is
materialized to shared storage, which truncates lineage and tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    explode,
    least,
    posexplode,
    size,
    struct,
    when,
)

from millbook.functions.aggregates import any_row
from millbook.operators.joins import attach, explode_join_keys
from millbook.operators.reshape import union_by_name
from millbook.sources.storage import materialize

# Pointers followed per pass. Each pass multiplies the pointer distance by _HOPS_PER_PASS + 1.
_HOPS_PER_PASS = 3


def find_leaves(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Return the nodes that are not the parent of any row in ``children``."""
    return nodes.join(
        children.select(col("parent").alias("node")).distinct(), "node", "left_anti"
    )


def expand_to_children(seeds: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each seed node and its direct children, with the seed's other columns. A node appears at most twice."""
    candidates = explode_join_keys(nodes, "_seed", "node", "parent")
    return candidates.join(seeds.withColumnRenamed("node", "_seed"), "_seed").drop(
        "_seed"
    )


def _join_ancestor(df: DataFrame, pointer_col: str, ancestors: DataFrame) -> DataFrame:
    """Add the struct column ``above``: the row of ``ancestors`` referenced by ``pointer_col``, or null."""
    lookup_df = ancestors.select(
        col("node").alias(pointer_col), struct(*ancestors.columns).alias("above")
    )
    return attach(df.drop("above"), lookup_df, pointer_col, spread_by="node")


def _aggregate_ancestors(
    nodes: DataFrame,
    initial: Column,
    merge: Callable[[Column, Column], Column],
    has_changed: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate ``value`` along each node's ancestor path. ``up`` stays non-null if the path was not fully traversed.

    ``merge(current, ancestor)`` combines the values of two consecutive path segments; ``ancestor`` is null for a
    missing parent. Iteration stops once ``has_changed(before, after)`` holds for no node on a hop. This is safe because
    any change further up a node's path would have reached one of its ancestors at exactly this distance.
    """
    state = nodes.select("node", col("parent").alias("up"), initial.alias("value"))
    completed: list[DataFrame] = []
    is_active = col("up").isNotNull()
    merged = when(is_active, merge(col("value"), col("above.value"))).otherwise(
        col("value")
    )
    while True:
        all_nodes = union_by_name([*completed, state])
        completed.append(state.filter(~is_active))
        df = state.filter(is_active)
        for _ in range(_HOPS_PER_PASS):
            df = _join_ancestor(df, "up", all_nodes).select(
                "node",
                col("above.up").alias("up"),
                merged.alias("value"),
                col("value").alias("before"),
            )
        df = materialize(
            df.select(
                "node",
                "up",
                "value",
                has_changed(col("before"), col("value")).alias("news"),
            )
        )
        state = df.drop("news")
        if df.filter("news").isEmpty():
            return union_by_name([*completed, state])


def find_roots(nodes: DataFrame, label: Column) -> DataFrame:
    """Return each ``node`` with its ``placement`` and, if ROOTED, its ``depth`` and the ``label`` of its ``root``.

    A node is ROOTED if its path ends at a node without a parent, ORPHAN if it ends at a parent that doesn't exist, and
    LOOP if it enters a cycle.
    """

    def build_path(placement: Column, root: Column, depth: Column) -> Column:
        return struct(
            placement.alias("placement"),
            root.alias("root"),
            depth.cast("bigint").alias("depth"),
        )

    def merge(current: Column, ancestor: Column) -> Column:
        placement = when(ancestor.isNull(), "ORPHAN").otherwise(ancestor["placement"])
        return build_path(
            placement, ancestor["root"], current["depth"] + ancestor["depth"]
        )

    is_root = col("parent").isNull()
    initial = build_path(
        when(is_root, "ROOTED").otherwise("LOOP"),
        when(is_root, label),
        (~is_root).cast("int"),
    )
    paths = _aggregate_ancestors(
        nodes,
        initial,
        merge,
        lambda before, after: before["placement"] != after["placement"],
    )
    depth = when(col("value.placement") == "ROOTED", col("value.depth")).cast("int")
    return paths.select("node", "value.placement", "value.root", depth.alias("depth"))


def propagate_to_descendants(
    nodes: DataFrame, is_seed: Column, value_col: str
) -> DataFrame:
    """Return one row per ``node`` and distinct ``value_col`` value (including null) among the seeds at or above it.

    A node missing from ``nodes`` blocks propagation to its descendants.
    """
    seeded = materialize(
        nodes.select(
            "node", "parent", F.filter(array(value_col), lambda _: is_seed).alias("own")
        )
    )
    inherited = _aggregate_ancestors(
        seeded,
        col("own"),
        lambda current, ancestor: coalesce(array_union(current, ancestor), current),
        lambda before, after: size(after) > size(before),
    )
    return inherited.select("node", explode("value").alias(value_col))


def aggregate_subtrees(
    nodes: DataFrame, sum_cols: Sequence[str], max_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``nodes`` with ``sum_cols`` and ``max_cols`` aggregated over each node and all its descendants.

    When a node's pointer spans L levels, its totals cover the descendants fewer than L levels down. Each pass sends
    these pre-aggregated totals to the ancestors L, 2L, ... levels up, so the root of a large tree receives few rows. A
    node becomes inactive once its pointer moves past the root. All nodes on a cycle share the same subtree (every node
    that leads into the cycle) and are assigned its totals in a final step.
    """
    measures = [*sum_cols, *max_cols]
    aggs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    ]
    is_active = col("up").isNotNull()

    # ``lowest`` is the minimum node ID on the path segment the pointer spans. On a cycle it converges to the cycle ID.
    state = nodes.select(
        "node", col("parent").alias("up"), col("node").alias("lowest"), *measures
    )
    partials = []
    while True:
        partials.append(state.filter(~is_active).select("node", *measures))
        state = materialize(
            _propagate_totals_up(state.filter(is_active), measures, aggs)
        )
        if state.filter("unsettled").isEmpty():
            break

    totals = (
        union_by_name([*partials, state.select("node", *measures)])
        .groupBy("node")
        .agg(struct(*aggs).alias("_below"))
    )
    cycle_totals = (
        nodes.join(state.filter(is_active).select("node", "loop"), "node")
        .groupBy("loop")
        .agg(struct(*aggs).alias("_around"))
    )
    cycle_nodes = attach(
        state.filter("on_loop").select("node", "loop"), cycle_totals, "loop", "inner"
    )
    result = coalesce("_around", "_below")
    return (
        nodes.join(totals, "node")
        .join(cycle_nodes, "node", "left")
        .select(
            *(
                result[name].alias(name) if name in measures else name
                for name in nodes.columns
            )
        )
    )


def _propagate_totals_up(
    active_nodes: DataFrame, measures: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Run one pointer-jumping pass of ``aggregate_subtrees``."""
    pointers = active_nodes.select("node", "up", "lowest")
    df = active_nodes.select(
        "node", "up", "lowest", array("node", "up").alias("stops"), *measures
    )
    for _ in range(_HOPS_PER_PASS):
        df = _join_ancestor(df, "up", pointers).withColumns(
            {
                "up": col("above.up"),
                "loop": col("above.lowest"),
                "lowest": least("lowest", "above.lowest"),
                "stops": array_append("stops", col("above.up")),
            }
        )

    # The last hop is the new pointer target. Its message carries no totals and only marks it as referenced.
    hop, last_hop = col("stop"), _HOPS_PER_PASS + 1
    messages = df.select(
        posexplode("stops").alias("stop", "node"), "up", "lowest", "loop", *measures
    )
    messages = messages.filter(col("node").isNotNull()).withColumns(
        {name: when(hop < last_hop, col(name)) for name in measures}
    )
    state = messages.groupBy("node").agg(
        *(
            F.max(when(hop == 0, col(name))).alias(name)
            for name in ("up", "lowest", "loop")
        ),
        *aggs,
        any_row(hop == last_hop - 1).alias("was_reached"),
        any_row(hop == last_hop).alias("on_loop"),
    )
    # Convergence: once two successive hops reach the same nodes, those are exactly the nodes on cycles. Once the last
    # segment alone contains the minimum ID of the whole path, a single segment spans the entire cycle.
    is_off_cycle = col("was_reached") & ~col("on_loop")
    is_cycle_id_pending = col("on_loop") & ~col("loop").eqNullSafe(col("lowest"))
    return state.withColumn("unsettled", is_off_cycle | is_cycle_id_pending).drop(
        "was_reached"
    )
