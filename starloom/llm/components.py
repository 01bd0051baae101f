"""Groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) reaches: id and component.

    Every round each id takes the smallest label among its neighbours, then the
    label of that label, so the number of rounds grows with the logarithm of a
    chain's length. Labels of a hub's neighbours are reduced before the shuffle.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("via"), "component")
        through = labels.select(F.col("id").alias("via"), F.col("component").alias("next"))
        step = stored(
            lower.join(through, "via").select("id", F.least("via", "next").alias("component"), F.col("component").alias("last")),
            "labels",
        )
        labels = step.select("id", "component")
        if step.filter("component <> last").isEmpty():
            return labels
