"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the minimum hash, which shrinks the graph by a
constant factor regardless of topology. Iterations get progressively cheaper, and even a long chain
converges quickly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import SizedLookupTable
from millrace.session import save_temporary

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given edges between numeric `a` and `b`.

    A component's ID is one of its node IDs. Nodes that only have self-loops are omitted.
    """
    leader_mappings: list[SizedLookupTable] = []
    # A checkpoint would retain Spark's size estimate, whose digit count triples with each
    # iteration's joins.
    edges = save_temporary(_normalize_edges(edges))
    while n_edges := edges.count():
        # The graph shrinks quickly, so writing a small file per shuffle task would dominate the cost.
        num_tasks = math.ceil(n_edges / _EDGES_PER_TASK)
        leaders = SizedLookupTable.of(
            _select_leaders(edges, seed=len(leader_mappings)).coalesce(num_tasks)
        )
        leader_mappings.append(leaders)
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        edges = save_temporary(_normalize_edges(contracted).coalesce(num_tasks))
    if not leader_mappings:
        return edges.toDF("node", "component")

    # Propagate component IDs from the most contracted graph back to the original nodes.
    resolved = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = SizedLookupTable(
            _relabel_nodes(leaders.rows, "component", resolved), leaders.n_rows
        )
    return resolved.rows


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: SizedLookupTable) -> DataFrame:
    """Replace each node in `column` with its `component` from `mapping`, if it has one.

    `df` must have exactly two columns.
    """
    (other_column,) = (name for name in df.columns if name != column)
    joined = mapping.attach(
        df.select(other_column, column).toDF("kept", "node"), ["node"]
    )
    return joined.select(
        F.col("kept").alias(other_column), F.coalesce("component", "node").alias(column)
    )
