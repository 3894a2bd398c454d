"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

COPIES_PER_BLOCK = 100_000


def keep(df: DataFrame, condition: Column, untested: Sequence[str] = ()) -> DataFrame:
    """Filter on expensive columns without predicate pushdown. Select the needed columns first.

    Catalyst pushes a plain filter below the projection that defines its columns, re-parsing the
    same text for every reference. A single-row generator between the two acts as an optimization
    barrier. ``untested`` columns bypass it and are computed only if used downstream.
    """
    row = struct(*(name for name in df.columns if name not in untested))
    return df.select(inline(array(row)), *untested).filter(condition).select(df.columns)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return a null-safe ``isin`` predicate that supports data skipping and partition pruning."""

    def to_literal(value) -> Column:
        # Dates before the year 1000 cannot be passed to the JVM as objects.
        return (
            lit(value.isoformat()).cast("date")
            if isinstance(value, date)
            else lit(value)
        )

    in_values = col(column).isin(
        [to_literal(value) for value in values if value is not None]
    )
    return in_values | col(column).isNull() if None in values else in_values


def select_non_null(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns and drop rows with a null in any of them, using :func:`keep`."""
    selected_df = df.select(*columns)
    return keep(selected_df, all_not_null(*selected_df.columns))


def sum_if(condition: Column, value: str | Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, defaulting to 0."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def scalar(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in any DataFrame."""
    return df.agg(agg_expr).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def repeat_rows(
    df: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Replicate each row by its ``count_col`` value, distributing large counts across tasks."""
    remaining = col(count_col) - col("_start")
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_start", explode(sequence(lit(0), col(count_col) - 1, lit(block))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", explode(sequence(lit(1), least(remaining, lit(block)))))
        .drop(count_col, "_start", "_copy")
    )
