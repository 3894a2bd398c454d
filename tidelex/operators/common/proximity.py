"""Grid-based spatial joins that find nearby candidate pairs without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, sequence, struct, xxhash64

from tidelex.support.joins import salted_join

# Wider cubes mean fewer copies of each point (3.4 on average in 3D) but more points to compare.
CUBE_WIDTH_IN_DISTANCES = 4
PAIRS_PER_BLOCK = 1000
BLOCKS_PER_CORE = 2


def find_nearby_candidates(
    points: DataFrame,
    coordinates: Sequence[Column],
    distance: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs of nearby rows ``a`` and ``b`` with equal ``keys``.

    Space is divided into a grid of cubes, and each row is joined only to the rows in cubes within
    ``distance``, including itself. Each ordered pair occurs once. The result is a superset of the
    pairs within ``distance``, so the caller must apply the exact distance filter.
    """
    cube_cols = _cube_columns(coordinates)

    def build_join_side(alias: str, radius: float) -> DataFrame:
        row = struct(
            *(column for column in points.columns if column not in keys)
        ).alias(alias)
        # Spark sorts fastest by the first join key, so put a high-cardinality key first.
        hash_key = xxhash64(*keys, *cube_cols).alias("_hash")
        return _explode_to_cubes(points, coordinates, distance, radius).select(
            hash_key, *keys, *cube_cols, row
        )

    pairs = build_join_side("a", distance).join(
        build_join_side("b", 0).hint("merge"), ["_hash", *keys, *cube_cols]
    )
    return pairs.select(*keys, "a", "b")


def find_nearby_targets(
    points: DataFrame,
    targets: DataFrame,
    coordinates: Sequence[Column],
    distance: float,
) -> DataFrame:
    """Return candidate pairs of a point ``a`` and a nearby target ``b``, each pair once.

    A salted join distributes the points of skewed cubes across tasks. The result is a superset of
    the pairs within ``distance``, so the caller must apply the exact distance filter.
    """
    cube_cols = _cube_columns(coordinates)

    def build_join_side(df: DataFrame, alias: str, radius: float) -> DataFrame:
        exploded = _explode_to_cubes(df, coordinates, distance, radius)
        return exploded.select(*cube_cols, struct(*df.columns).alias(alias))

    join_sides = build_join_side(points, "a", 0), build_join_side(
        targets, "b", distance
    )
    # A cube's targets are replicated to every block, so use only enough to keep the cores busy.
    max_blocks = BLOCKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    return salted_join(*join_sides, cube_cols, PAIRS_PER_BLOCK, max_blocks).select(
        "a", "b"
    )


def _cube_columns(coordinates: Sequence[Column]) -> list[str]:
    return [f"_cube_{axis}" for axis in range(len(coordinates))]


def _explode_to_cubes(
    df: DataFrame, coordinates: Sequence[Column], distance: float, radius: float
) -> DataFrame:
    """Replicate each row to every cube within ``radius``, with a margin for rounding error."""
    width = CUBE_WIDTH_IN_DISTANCES * distance
    for name, value in zip(_cube_columns(coordinates), coordinates):
        first, last = (
            floor((value + sign * 1.001 * radius) / width) for sign in (-1, 1)
        )
        df = df.withColumn(name, explode(sequence(first, last)) if radius else first)
    return df
