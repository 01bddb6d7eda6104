"""Connected components, and the groups of networks and countries that share measurements.

Labels spread along the links until nothing changes, and every round also
replaces a node's label by its label's label, so that even a long chain needs
few rounds.  Each round is written to the shared checkpoint folder: lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.config import UNKNOWN_COUNTRY, UNKNOWN_NETWORK, work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of a link.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored.
    """
    work_root(links.sparkSession)
    a, b = links.columns
    ends = F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("near")), F.struct(F.col(b).alias("node"), F.col(a).alias("near")))
    both = links.dropna().select(F.explode(ends).alias("end")).select("end.*").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        reached = (both.join(labels.select(F.col("node").alias("near"), "component"), "near")
                   .groupBy("node").agg(F.min("component").alias("reached")))
        joined = labels.join(reached, "node").select("node", F.col("component").alias("old"), F.least("component", "reached").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        labels = joined.join(further, "label").select("node", "old", F.least("label", "further").alias("component")).checkpoint()
        if labels.where("component != old").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def network_country_components(dm: DataFrame) -> DataFrame:
    """One row per network and country node with its component and component size.

    A network and a country are linked when some measurement has both.
    ``component`` is the least country code reachable from the node (NULL for
    a network linked to no country), ``size`` the number of nodes in it.
    """
    work_root(dm.sparkSession)
    asn = F.when(F.col("probe_asn") != UNKNOWN_NETWORK, F.col("probe_asn"))
    cc = F.when(F.col("probe_cc") != UNKNOWN_COUNTRY, F.col("probe_cc"))
    pairs = dm.select(asn.alias("asn"), cc.alias("cc")).distinct().checkpoint()
    # The prefixes keep the two kinds apart and sort countries before networks.
    country, network = F.concat(F.lit("0"), "cc"), F.concat(F.lit("1"), "asn")
    found = connected_components(pairs.select(country.alias("a"), network.alias("b")))
    every = pairs.select(F.explode(F.array(country, network)).alias("node")).dropna().distinct()
    nodes = every.join(found, "node", "left").select(
        F.when(F.col("node").startswith("0"), "cc").otherwise("asn").alias("node_type"),
        F.substring("node", 2, 2**31 - 1).alias("node"),
        F.when(F.col("node").startswith("0"), F.coalesce("component", "node")).otherwise(F.col("component")).alias("component"),
    ).withColumn("component", F.substring("component", 2, 2**31 - 1))
    sizes = nodes.where("component is not null").groupBy("component").agg(F.count("*").alias("size"))
    return nodes.join(sizes, "component", "left").select(
        "node_type", "node", "component", F.coalesce("size", F.lit(1)).cast("long").alias("size"))
