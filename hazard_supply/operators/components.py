"""Connected components of a graph of links, and counties linked by shared alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.session import configure


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return (_both_ways(links).withColumn("m", smallest).distinct().where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _gather_smaller(links: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of a node, and the node, to the smallest of them."""
    smallest = F.min("b").over(Window.partitionBy("a"))
    return (links.withColumn("m", smallest).distinct()
            .select(F.expr("if(b > m, b, a)").alias("a"), F.col("m").alias("b")))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour."""
    around = _both_ways(links).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return not around.where("low < a AND low < high").take(1)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type, in either direction and
    with repeats; rows with a null end are ignored.  Returns ``(node,
    component)`` for the nodes that occur in a link between two different
    nodes.

    Two rewritings alternate, each with one shuffle: larger neighbours move to
    the smallest node around, then smaller ones do.  Links never multiply, and
    a chain shortens by a factor each time, so the number of steps grows with
    the logarithm of its length.  It ends when every node is tied to the
    smallest one of its component and to nothing else.
    """
    configure(links.sparkSession)
    first, second = links.columns
    links = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"),
                          (F.col(first) != F.col(second)).alias("differ"))
             .where("differ").select("a", "b").checkpoint())
    while not _is_settled(links):
        links = _gather_smaller(_attach_to_smallest(links)).checkpoint()
    labels = F.array(*[F.struct(F.col(end).alias("node"), F.col("b").alias("component")) for end in ("a", "b")])
    return links.select(F.inline(labels)).distinct()


def county_alert_components(alerts: DataFrame) -> DataFrame:
    """Label every county with the smallest county code linked to it by shared alerts.

    Each alert ties its counties to the smallest of them, which leaves one
    small graph of county pairs however long the history is.
    """
    configure(alerts.sparkSession)
    pairs = alerts.select("alert_id", "county_fips").distinct()
    smallest = pairs.groupBy("alert_id").agg(F.min("county_fips").alias("smallest"))
    links = pairs.join(smallest, "alert_id").select("county_fips", "smallest").distinct().checkpoint()
    linked = connected_components(links)
    labels = (links.select("county_fips").distinct()
              .join(linked.withColumnRenamed("node", "county_fips"), "county_fips", "left")
              .select("county_fips", F.coalesce("component", "county_fips").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("county_fips", "component", "component_size")
