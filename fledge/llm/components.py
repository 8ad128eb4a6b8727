"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fledge.session import new_run_dir
from fledge.sources.tables import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (long columns ``a`` and ``b``): node and component, one of the nodes linked with it.

    In every round each node points to the first of itself and its neighbours, in one random order, and the edges are
    drawn again between the nodes pointed to.  In a component with a hub, however large, the hub points to the first node
    of all in one round, and what is left of the others in the next; a chain loses about half of its nodes in each.
    """
    spark = edges.sparkSession

    def stage(rows: DataFrame) -> DataFrame:
        return stage_table(rows, new_run_dir(spark, "components"))

    edges = stage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = F.explode(F.array(*(F.struct(F.col(one).alias("node"), F.col(other).alias("other"))
                               for one, other in (("a", "b"), ("b", "a"), ("a", "a"), ("b", "b"))))).alias("edge")
    owners = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    started = False
    while not edges.isEmpty():
        first = F.min_by("other", F.xxhash64("other"))
        nearest = stage(edges.select(both).select("edge.*").groupBy("node").agg(first.alias("target")))
        moved = nearest.select(F.col("node").alias("component"), "target")
        owners = nearest.select("node", F.col("target").alias("component")) if not started else stage(
            owners.join(moved, "component", "left").select("node", F.coalesce("target", "component").alias("component")))
        left, right = nearest.toDF("a", "a_target"), nearest.toDF("b", "b_target")
        between = edges.join(left, "a").join(right, "b").select("a_target", "b_target")
        # A node that others point to may itself point on; that link has to stay.
        onward = nearest.select(F.col("target").alias("node")).distinct().join(nearest, "node")
        edges = stage(between.union(onward).toDF("a", "b").where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        started = True
    return owners
