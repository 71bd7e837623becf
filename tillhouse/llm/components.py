"""Connected components by randomised contraction, using only DataFrame operations.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to another node.

    Each component is identified by one of its nodes, chosen deterministically. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. The result is stored in ``scratch``.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours under a
    random ordering. This shrinks the graph by a constant factor regardless of topology, so a path
    takes a logarithmic number of iterations and the total cost is a few passes over the edges.
    Adjacency lists are never collected, so a high-degree node is only a skewed join key.
    """
    with Scratch(edges_df.sparkSession) as iteration_scratch:
        mapping_dfs = []
        edges_df = iteration_scratch.store(_normalize_edges(edges_df))
        while not edges_df.isEmpty():
            # Use each seed twice: a star graph merges its hub first and its remaining leaves next.
            mapping_dfs.append(
                iteration_scratch.store(
                    _label_by_min_hash_neighbour(edges_df, seed=len(mapping_dfs) // 2)
                )
            )
            edges_df = iteration_scratch.store(
                _normalize_edges(relabel(edges_df, mapping_dfs[-1], "a", "b"))
            )
        labels_df = edges_df.selectExpr("a AS node", "b AS component").limit(0)
        for mapping_df in reversed(mapping_dfs):
            labels_df = relabel(mapping_df, labels_df, "component")
        return scratch.store(labels_df)


def relabel(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with component IDs, leaving unmatched nodes unchanged."""
    for name in columns:
        lookup_df = labels_df.selectExpr("node AS _node", "component AS _component")
        df = df.join(lookup_df, F.col(name) == F.col("_node"), "left")
        df = df.withColumn(name, F.coalesce("_component", name)).drop(
            "_node", "_component"
        )
    return df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_by_min_hash_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS first"
    )
    return endpoints_df.groupBy("node").agg(
        F.expr(f"min_by(first, xxhash64({seed}, first)) AS component")
    )
