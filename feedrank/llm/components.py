"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task handles, or so.
TASK_LINKS = 200_000
_LEAST_TASKS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component
    is named after its smallest node.

    Every pass hooks each node to the smallest name among its neighbours, then
    follows names to their own names, so that chains shrink by half. A pass
    moves a row per node and link, however many links a node has, and ends in a
    checkpoint. The number of tasks follows the number of links, as many passes
    over few links would else leave a great many tiny files.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    tasks = max(_LEAST_TASKS, math.ceil(both.count() / TASK_LINKS))
    both = both.coalesce(tasks)
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")).coalesce(tasks).checkpoint()
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    before = names.agg(total).first()[0]
    while before is not None:
        near = both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near"))
        # What a node learns also holds for the node it was named after.
        hooked = names.join(near, names.node == near.a).select("node", "component", F.least("component", "near").alias("near")).coalesce(tasks)
        told = hooked.select(F.explode(F.array(F.struct("node", "near"), F.struct(F.col("component").alias("node"), "near"))).alias("x"))
        told = told.groupBy("x.node").agg(F.min("x.near").alias("near")).coalesce(tasks)
        up = told.select(F.col("node").alias("name"), F.col("near").alias("next"))
        names = told.join(up, told.near == up.name, "left").select("node", F.least("near", "next").alias("component")).coalesce(tasks).checkpoint()
        after = names.agg(total).first()[0]  # names only ever get smaller
        if after == before:
            break
        before = after
    return names
