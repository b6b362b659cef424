"""Aggregate expressions that handle edge cases Spark's built-in functions do not."""


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null columns; null if either is constant.

    On a constant column, Spark's ``corr`` divides by zero or returns floating-point noise.
    """
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    is_defined = f"min({x}) < max({x}) AND min({y}) < max({y}) AND {corr} IS NOT NULL"
    return f"if({is_defined}, greatest(-1.0D, least(1.0D, {corr})), NULL)"
