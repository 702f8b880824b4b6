"""Families of product codes: spellings and suffix variants linked transitively.

Nodes are trimmed, upper-cased codes from every table. Two nodes are linked when their
alphanumeric keys are equal, or when one is the other with a variant suffix added.
Equal-key groups are linked through one hub node per key (never all pairs inside a
group), then connected components give each node its family: the smallest code of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import alnum_key, base_code, nonempty, trimmed_key
from mercurio.operators.components import connected_components
from mercurio.operators.current import materialize

# Prefix of the hub node standing for one alphanumeric key; hubs carry no label of
# their own, so a family is always named by a real code.
_HUB = "key:"


def code_nodes(*tables: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed codes of the given tables (each with an ``item`` column)."""
    nodes = None
    for t in tables:
        part = t.select(nonempty(trimmed_key("item")).alias("node")).where(F.col("node").isNotNull()).distinct()
        nodes = part if nodes is None else nodes.unionByName(part)
    return nodes.distinct()


def code_variant_families(*tables: DataFrame) -> DataFrame:
    """One row per code: its family (smallest code linked to it) and the family's size."""
    nodes = materialize(code_nodes(*tables))
    hubs = nodes.select("node", F.concat(F.lit(_HUB), alnum_key("node")).alias("hub"))
    hub_nodes = hubs.select(F.col("hub").alias("node"), F.lit(None).cast("string").alias("label")).distinct()
    hub_edges = hubs.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    base = nodes.select("node", base_code("node").alias("base")).where(F.col("base") != F.col("node"))
    suffix_edges = base.join(nodes.withColumnRenamed("node", "base"), "base", "left_semi").select(
        F.col("node").alias("src"), F.col("base").alias("dst"))
    all_nodes = nodes.withColumn("label", F.col("node")).unionByName(hub_nodes)
    labels = connected_components(hub_edges.unionByName(suffix_edges), all_nodes)
    members = labels.join(nodes, "node", "left_semi").select(F.col("node").alias("item"), F.col("label").alias("family"))
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return members.join(sizes, "family").select("item", "family", "family_size")
