"""Resolve parent-child hierarchies of any depth, including cycles, by pointer jumping.

Every element keeps a pointer to its ancestor 2^k levels up, and each iteration doubles that
distance. The number of iterations is therefore logarithmic in the longest chain, and the state
holds one row per element: ancestor lists are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.storage import materialize


def resolve_hierarchy(
    elements: DataFrame, scope: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Find each element's ``root_ne_id`` and sum the ``totals`` columns over its subtree.

    ``elements`` has one row per non-null ``scope`` and ``ne_id``, with a ``parent_ne_id``. A root
    is an element whose parent has no row in the same scope. If a chain leads into a cycle instead,
    its root is the cycle's smallest ID. Totals include the element itself, and all members of a
    cycle are descendants of each other. ``elements`` is read several times, so materialize it.
    """
    keys = [*scope, "ne_id"]
    parents = elements.selectExpr(*scope, "ne_id AS parent_ne_id", "ne_id AS above")
    state = materialize(
        elements.join(parents, [*scope, "parent_ne_id"], "left").select(
            *keys, "above", F.col("ne_id").alias("root_ne_id"), *totals
        )
    )
    prev_n_reached = None
    while True:
        state = materialize(_pointer_jump(state, scope, totals))
        n_unresolved, n_reached, n_relabelled = state.agg(
            F.count("above"), F.count_if("reached"), F.count_if("relabelled")
        ).first()
        if n_unresolved == 0:
            return state.select(*keys, "root_ne_id", *totals)
        # Once doubling the distance stops shrinking the reached set, it holds only cycle members.
        if n_reached == prev_n_reached and n_relabelled == 0:
            return _resolve_cycles(state, elements, scope, totals)
        prev_n_reached = n_reached


def _pointer_jump(
    state: DataFrame, scope: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Double the distance covered by ``above``, ``root_ne_id`` and the totals.

    Until a chain is resolved, ``root_ne_id`` is the smallest ID seen on it.
    """
    keys = [*scope, "ne_id"]
    unresolved = state.filter(F.isnotnull("above"))
    resolved = state.filter(F.isnull("above")).select(*keys, "root_ne_id", *totals)
    ancestors = state.selectExpr(
        *scope, "ne_id AS above", "above AS next_above", "root_ne_id AS next_root"
    )
    root = F.when(F.isnull("next_above"), F.col("next_root")).otherwise(
        F.least("root_ne_id", "next_root")
    )
    advanced = unresolved.join(ancestors, [*scope, "above"]).select(
        *keys,
        F.col("next_above").alias("above"),
        root.alias("root_ne_id"),
        (root != F.col("root_ne_id")).alias("relabelled"),
        *totals,
    )
    propagated_totals = unresolved.selectExpr(
        *scope, "above AS ne_id", "true AS reached", *totals
    )
    return (
        advanced.unionByName(resolved, allowMissingColumns=True)
        .unionByName(propagated_totals, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("above", "root_ne_id", "relabelled", "reached")
            ),
            *(F.sum(name).alias(name) for name in totals),
        )
    )


def _resolve_cycles(
    state: DataFrame, elements: DataFrame, scope: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Assign unresolved chains their cycle's root, and cycle members their component's totals."""
    keys = [*scope, "ne_id"]
    component_keys = [*scope, "root_ne_id"]
    cycle_roots = state.filter("reached").selectExpr(
        *scope, "ne_id AS above", "root_ne_id AS ring_root"
    )
    with_roots = state.join(cycle_roots, [*scope, "above"], "left").withColumn(
        "root_ne_id", F.coalesce("ring_root", "root_ne_id")
    )
    if not totals:
        return with_roots.select(*keys, "root_ne_id")
    component_totals = (
        with_roots.filter(F.isnotnull("above"))
        .select(*keys, "root_ne_id")
        .join(elements, keys)
        .groupBy(*component_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
    cycle_members = (
        state.filter("reached")
        .select(*keys, "root_ne_id")
        .join(component_totals, component_keys)
    )
    non_cycle_members = with_roots.filter(F.isnull("reached")).select(
        *keys, "root_ne_id", *totals
    )
    return non_cycle_members.unionByName(cycle_members)
