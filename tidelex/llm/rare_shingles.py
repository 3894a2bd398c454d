"""Use rare shingles to distinguish texts that share a template.

Boilerplate-heavy pages collide on most MinHash coordinates whether or not they are near duplicates,
so merging their long posting lists would require an all-pairs comparison. Two properties avoid it:

- If two sets share no *rare* shingle, all their rare shingles fall outside the intersection. The
  rare shingle count therefore bounds the similarity a set can reach through the template alone.
- If two similar sets share rare shingles, the rarest appears in a short prefix of both (prefix
  filtering; Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). The pair can then be
  found in that shingle's short posting list.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidelex.llm.frames import checkpoint_step
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import dropping_steps


@dropping_steps()
def find_rare_shingles(
    sets: DataFrame, min_percent: int, max_holders: int
) -> DataFrame:
    """Return ``node, passive, apart, rarest`` for each ``node, shingles`` row with a rare shingle.

    A shingle is rare if it occurs in at most ``max_holders`` of the input sets. Unless they share
    a rare shingle, two ``passive`` sets cannot reach a Jaccard similarity of ``min_percent``, and a
    set flagged ``apart`` cannot reach it with any other set. ``rarest`` holds the prefix used by
    :func:`build_rare_postings`.
    """
    sets_with_size = checkpoint_step(sets).withColumn(
        "size", F.size("shingles").cast("long")
    )
    postings = sets_with_size.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    is_shared = col("n_holders") > 1
    is_rare = col("n_holders") <= max_holders
    doc_frequencies = postings.groupBy("shingle").agg(count("*").alias("n_holders"))
    shared_shingles = checkpoint_step(doc_frequencies.filter(is_shared))
    sorted_by_rarity = sort_array(
        collect_list(when(is_shared, struct("n_holders", "shingle")))
    )
    rare_by_node = (
        postings.join(
            broadcast_if_small(shared_shingles.filter(~is_rare)), "shingle", "left_anti"
        )
        .join(shared_shingles.filter(is_rare), "shingle", "left")
        .groupBy("node", "size")
        .agg(count("*").alias("n_rare"), sorted_by_rarity["shingle"].alias("shared"))
    )
    size, n_rare = col("size"), col("n_rare")
    n_exclusive = n_rare - F.size("shared")

    def is_below_threshold(
        n_unshared: Column, n_other_unshared: Column | int
    ) -> Column:
        return 100 * (size - n_unshared) < min_percent * (size + n_other_unshared)

    def build_prefix_entry(shingle: Column, index: Column) -> Column:
        is_passive = is_below_threshold(n_exclusive + index, n_exclusive + index)
        return struct(shingle.alias("shingle"), is_passive.alias("passive"))

    prefix = F.filter(
        "shared", lambda _, index: ~is_below_threshold(n_exclusive + index, 0)
    )
    return checkpoint_step(
        rare_by_node.select(
            "node",
            is_below_threshold(n_rare, n_rare).alias("passive"),
            is_below_threshold(n_rare, 0).alias("apart"),
            transform(prefix, build_prefix_entry).alias("rarest"),
        )
    )


def empty_rare_shingles(spark: SparkSession) -> DataFrame:
    """Return an empty :func:`find_rare_shingles` result whose joins the optimizer can eliminate."""
    rarest_type = "array<struct<shingle:long,passive:boolean>>"
    schema = f"node long, passive boolean, apart boolean, rarest {rarest_type}"
    return spark.createDataFrame([], schema).filter(lit(False))


def build_rare_postings(rare_shingles: DataFrame) -> DataFrame:
    """Build small candidate groups (``group, node, passive``) for pairs sharing a rare shingle.

    If two similar sets share a rare shingle and one is passive, some group contains both, and at
    least one is not ``passive`` in that group. Shingles with identical posting lists form one group.
    """
    shingle_window = Window.partitionBy("shingle")
    return (
        rare_shingles.select("node", col("passive").alias("needed"), inline("rarest"))
        .withColumns(
            {
                "needed": bool_or("needed").over(shingle_window),
                "group": bit_xor(xxhash64("node")).over(shingle_window),
            }
        )
        .filter("needed")
        .groupBy("group", "node")
        .agg(bool_and("passive").alias("passive"))
    )
