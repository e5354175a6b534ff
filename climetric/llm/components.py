"""Connected components of a link table, as joins and grouped minima.

Each pass hooks every node onto its smallest neighbour, follows the hooks to
their ends by pointer jumping, and replaces the links' ends by what they lead
to.  Links inside a finished group vanish, so the table shrinks geometrically
and no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.operators.materialize import materialize


def _follow(hooks: DataFrame) -> DataFrame:
    """Replace every hook by the end of its chain of hooks."""
    while True:
        onward = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = materialize(hooks.join(onward, "parent").select("node", "parent", "grandparent"))
        hooks = jumped.select("node", F.col("grandparent").alias("parent"))
        if jumped.filter(F.col("parent") != F.col("grandparent")).isEmpty():
            return hooks


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of long ids to ``(node, component)``, one row per linked node.

    ``component`` is the smallest id reachable from the node.  Repeated links,
    links to itself and null ends are harmless; an empty table gives no rows.
    """
    links = materialize(links.select("a", "b").filter(F.col("a") != F.col("b")))
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = materialize(both.groupBy(F.col("a").alias("node"))
                            .agg(F.min("b").alias("smallest"))
                            .select("node", F.least("node", "smallest").alias("parent")))
        hooks = _follow(hooks)
        steps.append(hooks)
        ends = (links
                .join(hooks.select(F.col("node").alias("a"), F.col("parent").alias("to_a")), "a")
                .join(hooks.select(F.col("node").alias("b"), F.col("parent").alias("to_b")), "b")
                .filter(F.col("to_a") != F.col("to_b")))
        links = materialize(ends.select(F.least("to_a", "to_b").alias("a"),
                                        F.greatest("to_a", "to_b").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("parent", "component")
    for hooks in steps[1:]:
        onward = hooks.select(F.col("node").alias("component"), "parent")
        found = (found.join(onward, "component", "left")
                 .select("node", F.coalesce("parent", "component").alias("component")))
    return found
