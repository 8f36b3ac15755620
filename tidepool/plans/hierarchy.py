"""Walking a parent-child hierarchy to any depth with a recursive SQL query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import new_work_dir

#: Settings that stop a recursive query; -1 lifts them.
LIMITS = ("spark.sql.cteRecursionRowLimit", "spark.sql.cteRecursionLevelLimit")

WALK_SQL = """
WITH RECURSIVE walk(node, parent, root, depth, path) AS (
  SELECT node, parent, node, 0, CAST(node AS STRING) FROM {edges} WHERE parent IS NULL
  UNION ALL
  SELECT e.node, e.parent, w.root, w.depth + 1, concat(w.path, '/', CAST(e.node AS STRING))
  FROM {edges} e JOIN walk w ON e.parent = w.node
)
SELECT node, parent, root, depth, path FROM walk
"""


def walk_hierarchy(spark: SparkSession, edges: DataFrame, view: str = "hierarchy_edges") -> DataFrame:
    """Every node reachable from a root (a node without parent), with its root, depth and path.

    ``edges`` has ``node`` and ``parent``. Each recursion step is one distributed join of the
    previous level with the edges, so the work grows with the tree, not with its depth alone.
    Edges are stored before the walk, so no step computes them again, and the result is stored too. A tree
    can have any depth and number of nodes; a cycle never reaches a root, so it is not walked.
    """
    work = new_work_dir(spark, "hierarchy")
    edges.select("node", "parent").write.parquet(f"{work}/edges")
    spark.read.parquet(f"{work}/edges").createOrReplaceTempView(view)
    limits = {name: spark.conf.get(name) for name in LIMITS}
    try:
        for name in LIMITS:
            spark.conf.set(name, "-1")
        spark.sql(WALK_SQL.format(edges=view)).write.parquet(f"{work}/walk")
    finally:
        for name, value in limits.items():
            spark.conf.set(name, value)
    return spark.read.parquet(f"{work}/walk")
