"""Pairwise overlap between the item sets of a small number of labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tidelex.functions.scores import jaccard


def compute_label_overlap(
    df: DataFrame, item_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``label_a < label_b, n_a, n_b, n_both, jaccard`` for label pairs that share an item.

    Assumes many items, with few labels each and few distinct label combinations. Items are counted
    per combination first, so only the distinct combinations are exploded into label pairs.
    Duplicate rows do not affect the result.
    """
    exploded_labels = (
        df.groupBy(*item_cols)
        .agg(sort_array(collect_set(label_col)).alias("labels"))
        .groupBy("labels")
        .agg(count("*").alias("n_items"))
        .select("labels", "n_items", posexplode("labels").alias("place", "label_a"))
    )
    label_counts = exploded_labels.groupBy("label_a").agg(F.sum("n_items").alias("n_a"))
    later_labels = F.slice("labels", col("place") + 2, size("labels"))
    return (
        exploded_labels.select(
            "label_a", explode(later_labels).alias("label_b"), "n_items"
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("n_items").alias("n_both"))
        .join(label_counts, "label_a")
        .join(label_counts.toDF("label_b", "n_b"), "label_b")
        .select("label_a", "label_b", "n_a", "n_b", "n_both")
        .withColumn("jaccard", jaccard("n_both", "n_a", "n_b"))
    )
