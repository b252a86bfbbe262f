"""Distributed connected components using graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chalkline.llm.frames import settle
from chalkline.operators.lookup import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``left`` or ``right`` column of ``edges`` to a representative node, its ``component``.

    In each iteration, every node takes the minimum label among itself and its neighbours,
    and only edges between different labels are kept. The ordering alternates between
    natural order, which collapses a star in one step, and a new random order, which halves
    a chain. The number of iterations is therefore logarithmic in the longest path.
    """
    label_mappings = []
    for iteration in count():
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), "left", "right"
        )
        left, right = (
            struct(
                (xxhash64(side, lit(iteration)) * (iteration % 2)).alias("rank"),
                col(side).alias("name"),
            )
            for side in ("left", "right")
        )
        labels = settle(
            endpoints.groupBy("node").agg(
                F.min(least(left, right))["name"].alias("component")
            )
        )
        label_mappings.append(labels)
        relabelled = relabel(
            relabel(edges, "left", labels, spread_by="right"),
            "right",
            labels,
            spread_by="left",
        )
        edges = settle(
            relabelled.filter(col("left") != col("right"))
            .select(
                least("left", "right").alias("left"),
                greatest("left", "right").alias("right"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break
    components = label_mappings.pop()
    while label_mappings:
        components = settle(
            relabel(label_mappings.pop(), "component", components, spread_by="node")
        )
    return components


def relabel(
    df: DataFrame, column: str, components: DataFrame, *, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its component, if it has one.

    To mitigate join skew, ``spread_by`` should name a column that varies across the rows of a high-degree node.
    """
    mapping = components.select(
        col("node").alias(column), col("component").alias("relabelled")
    )
    joined = lookup_join(df, mapping, [column], spread_by=[spread_by])
    return joined.withColumn(column, coalesce("relabelled", column)).drop("relabelled")
