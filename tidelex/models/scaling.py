"""Feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, stddev_pop

from tidelex.support.scratch import materialize_with_metrics

# Standard deviations up to this value are treated as floating-point noise in a constant feature.
MIN_STDDEV = 1e-9


def standardise_features(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Materialize ``df`` and return it with a z-score expression for each non-constant feature."""
    materialized_df, metrics = materialize_with_metrics(
        df,
        **{f"mean_{name}": avg(name) for name in feature_cols},
        **{f"spread_{name}": stddev_pop(name) for name in feature_cols},
    )
    return materialized_df, {
        name: (col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name in feature_cols
        if (metrics[f"spread_{name}"] or 0) > MIN_STDDEV
    }
