"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, so losing an executor only requires recomputing one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.skew import join_lookup, measure_bytes
from tierflow.sources.scratch import ScratchSpace, materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` to the ``root`` whose parent is null or unknown.

    Adds ``root``, the number of ``hops`` to it, and ``passes_marked``: whether any ancestor is ``marked``.
    All three are null if the path leads into a cycle. Pointer jumping doubles the distance covered in each
    iteration, so a chain of n nodes takes O(log n) joins.
    """
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("marked").alias("parent_marked")
    )
    has_parent = F.col("parent_marked").isNotNull()
    initial_path = F.struct(
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("root"),
        has_parent.cast("bigint").alias("hops"),
        F.coalesce("parent_marked", F.lit(False)).alias("passes_marked"),
        has_parent.alias("unfinished"),
    )
    extended_path = F.struct(
        F.col("onward.root"),
        F.try_add("walk.hops", "onward.hops").alias("hops"),
        (F.col("walk.passes_marked") | F.col("onward.passes_marked")).alias(
            "passes_marked"
        ),
        F.col("onward.unfinished"),
    )
    resolved_path = F.when(~F.col("walk.unfinished"), F.col("walk"))

    with ScratchSpace(nodes.sparkSession, "chains") as scratch:
        paths = join_lookup(nodes, parents, ["parent"]).select(
            *nodes.columns, initial_path.alias("walk")
        )
        paths, unresolved_count = scratch.store_counting(
            paths, F.col("walk.unfinished")
        )

        # Each iteration resolves at least the path nearest to a root, so no progress means only cycles remain.
        previous_count = None
        while unresolved_count not in (0, previous_count):
            ancestor_paths = paths.select(
                F.col("node").alias("reached"), F.col("walk").alias("onward")
            )
            joined = join_lookup(
                paths.withColumn("reached", F.col("walk.root")),
                ancestor_paths,
                ["reached"],
                "inner",
            )
            previous_count = unresolved_count
            paths, unresolved_count = scratch.store_counting(
                joined.select(*nodes.columns, extended_path.alias("walk")),
                F.col("walk.unfinished"),
            )

        result = paths.select(
            *nodes.columns,
            resolved_path["root"].alias("root"),
            resolved_path["hops"].cast("int").alias("hops"),
            resolved_path["passes_marked"].alias("passes_marked"),
        )
        return materialize(result, "chains")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two columns) with the smallest node in its ``component``.

    The smallest node of each component has no row of its own in the output.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step adds edges, and long chains shrink geometrically until each component is a star.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        directed_edges = scratch.store(
            directed_edges.filter(F.col("node") != F.col("lower"))
        )
        max_lookup_bytes = measure_bytes(directed_edges)
        while not _is_star_forest(directed_edges):
            directed_edges = scratch.store(
                _small_star(
                    _large_star(directed_edges, max_lookup_bytes), max_lookup_bytes
                )
            )
        return materialize(
            directed_edges.withColumnRenamed("lower", "component"), "components"
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame, max_lookup_bytes: int) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = join_lookup(
        edges, min_neighbours, ["lower"], lookup_bytes=max_lookup_bytes
    )
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, max_lookup_bytes: int) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, _min_neighbours(edges), ["node"], "inner", lookup_bytes=max_lookup_bytes
    )
    upper = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return joined.select(upper.alias("node"), F.col("lowest").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a centre (no edge to a smaller node) or a leaf (a single edge, to a smaller node)."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("downward", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("downward").alias("downward"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("downward") == 1) & (F.col("links") > 1)).isEmpty()
