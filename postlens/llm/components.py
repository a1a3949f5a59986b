"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from postlens.frames import stack_rows
from postlens.operators.lookups import GroupStats
from postlens.storage import materialise, materialise_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    ``edges`` has the bigint columns ``a`` and ``b``. Edges are undirected and may be duplicated. Each component is
    labelled with the id of one of its nodes.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours and relabels the edges,
    until no edges remain (Bögeholz, Brand and Todor, 2020). Ranking by node id contracts a star immediately;
    ranking randomly in alternate iterations shortens long chains, so the number of iterations is logarithmic. Each
    iteration is checkpointed, and ``GroupStats`` keeps high-degree nodes out of the shuffles to avoid skew.
    """
    a, b = col("a"), col("b")
    edges = edges.select(stack_rows([{"a": a, "b": b}, {"a": b, "b": a}]))
    edges = materialise(edges.filter(a != b).distinct())
    assignments = edges.select(a.alias("node"), a).distinct()
    iteration = 0
    while not edges.isEmpty():
        iteration += 1
        # Add a self-loop per member so that converged components are retained and row counts reflect component size.
        candidates = edges.unionByName(assignments.select(a, a.alias("b")))
        leader = min_by(b, _rank(b, iteration)).alias("leader")
        leaders = GroupStats(
            materialise_as_parquet(
                candidates.groupBy("a").agg(leader, count("*").alias("n_rows")),
                "leaders",
            ),
            ["a"],
        )
        assignments = materialise(
            leaders.attach(assignments).select("node", col("leader").alias("a"))
        )
        for _ in "ab":
            edges = leaders.attach(edges).select(b.alias("a"), col("leader").alias("b"))
        edges = materialise(edges.filter(a != b).distinct())
    return assignments.select("node", a.alias("component"))


def _rank(node: Column, iteration: int) -> Column:
    return (
        node if iteration == 1 or iteration % 2 == 0 else xxhash64(node, lit(iteration))
    )
