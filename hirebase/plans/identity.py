"""Employee rows that denote one hire.

Rows are linked when they share an id, or when both have a name and a hire
time and agree on the hire time and on the name folded (trimmed of Unicode
whitespace, fully lower-cased) with a non-blank folded name.  Clusters are the
connected components of these links (``operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebase.functions import fold_name, is_blank
from hirebase.operators.components import min_label_components


def employee_identity_clusters(employees: DataFrame) -> DataFrame:
    """One row per distinct id: the smallest id of its cluster and the cluster's id count."""
    folded = fold_name(F.col("name"))
    links = (employees.where(F.col("name").isNotNull() & F.col("datetime").isNotNull() & ~is_blank(folded))
             .select(F.col("id").alias("node"), F.struct(folded.alias("n"), F.col("datetime")).alias("key")))
    nodes = employees.select(F.col("id").alias("node")).distinct()
    labels = min_label_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_ids"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("id"), F.col("label").alias("cluster_id"), "cluster_ids"))
