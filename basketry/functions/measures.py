"""Support thresholds and association metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIN_SUPPORT = 0.1


def check_min_support(min_support: float) -> None:
    """Raise ``ValueError`` unless ``min_support`` is between 0 and 1, inclusive."""
    if not 0 <= min_support <= 1:
        raise ValueError(f"min_support must lie between 0 and 1, not {min_support}")


def check_max_size(max_size: int | None) -> None:
    """Raise ``ValueError`` unless the maximum itemset size is ``None`` or at least 1."""
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")


def share(numerator: Column | str, denominator: Column | str | int) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        numerator, F.lit(denominator) if isinstance(denominator, int) else denominator
    )


def min_support_count(n_baskets: Column, min_support: float) -> Column:
    """Return the smallest count that satisfies ``count / n_baskets > min_support`` in double precision.

    Comparing against ``min_support * n_baskets`` is not equivalent: rounding makes it accept 29 of 100 at 0.29.
    """
    estimate = F.floor(n_baskets * float(min_support))
    return (
        F.when(share(estimate, n_baskets) > min_support, estimate)
        .when(share(estimate + 1, n_baskets) > min_support, estimate + 1)
        .otherwise(estimate + 2)
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def jaccard(n_both: Column, n_left: Column, n_right: Column) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return share(n_both, n_left + n_right - n_both)


def phi_coefficient(
    n_both: Column, n_left: Column, n_right: Column, n_total: Column
) -> Column:
    """Return the correlation of two binary variables, or null if either is constant."""
    covariance = exact_product(n_total, n_both) - exact_product(n_left, n_right)
    variance_product = (
        n_left.cast("double") * n_right * (n_total - n_left) * (n_total - n_right)
    )
    return share(covariance.cast("double"), F.sqrt(variance_product))
