"""Association measures between two sets, computed from their counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def jaccard(n_both: str, n_first: str, n_second: str) -> Column:
    """Compute the Jaccard index from three count columns; null if the union is empty."""
    both = col(n_both)
    return try_divide(both, col(n_first) + col(n_second) - both)


def chi_square(n_both: str, n_first: str, n_second: str, n_total: str) -> Column:
    """Compute Pearson's uncorrected chi-square for a 2x2 table; null if a marginal is zero."""
    both, first, second, total = map(col, (n_both, n_first, n_second, n_total))
    # Use decimals: the two products nearly cancel for independent sets and can exceed 64 bits.
    determinant = (
        total.cast("decimal(19,0)") * both - first.cast("decimal(19,0)") * second
    )
    marginal_product = (
        first.cast("double") * second * (total - first) * (total - second)
    )
    return try_divide(total * determinant.cast("double") ** 2, marginal_product)


def lift(n_both: str, n_first: str, n_second: str, n_total: str) -> Column:
    """Compute the ratio of observed co-occurrences to those expected under independence."""
    return try_divide(
        col(n_total).cast("double") * col(n_both),
        col(n_first).cast("double") * col(n_second),
    )
