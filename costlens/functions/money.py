"""Exact money arithmetic.

Costs are ``decimal(28,10)``. Splitting a cost by weights works on integer units of 1e-10 held as
``bigint``: ``share = units * weight div total`` (truncated toward zero) computed through
``decimal(38,0)``, and one chosen row per group receives the remainder, so the parts of every cost
add up to it exactly. Spark's decimal multiply-then-divide would silently keep only six places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COST_TYPE = "decimal(28,10)"
AMOUNT_TYPE = "decimal(38,10)"
SCALE = 10_000_000_000  # units per currency unit (10 decimal places)


def parse_cost(text: Column) -> Column:
    """Exact value of a cost text, plain or exponent form, rounded half-up to 10 places; null if unreadable."""
    return text.try_cast(COST_TYPE)


def to_units(cost: Column) -> Column:
    """Cost as a whole number of 1e-10 units (exact: the product is an integer)."""
    return (cost * F.lit(SCALE)).cast("bigint")


def units_to_amount(units: Column) -> Column:
    """Whole 1e-10 units back to an exact ``decimal(38,10)`` amount."""
    return (units.cast("decimal(20,0)") / F.lit(SCALE).cast("decimal(11,0)")).cast(AMOUNT_TYPE)


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT_TYPE)


def weighted_split(
    df: DataFrame,
    group_cols: list[str],
    units_col: str,
    weight_col: str,
    first_order: list[Column],
    out_col: str = "amount_units",
) -> DataFrame:
    """Split ``units_col`` of each group among its rows in proportion to ``weight_col``.

    Every row gets ``units * weight div sum(weight)`` (truncated toward zero); the first row by
    ``first_order`` also gets what truncation left over. When the weights of a group sum to 0
    (or are null), the first row gets everything and the others 0. All rows of a group must carry
    the same ``units_col``. Groups are small (the jobs of one line, the projects of one line), so a
    window per group is cheap; include the upstream join keys in ``group_cols`` to reuse its
    partitioning.
    """
    w = Window.partitionBy(*group_cols)
    weight = F.coalesce(F.col(weight_col).cast("bigint"), F.lit(0))
    staged = (
        df.withColumn("_w", weight)
        .withColumn("_total", F.sum("_w").over(w))
        .withColumn(
            "_share",
            F.when(
                F.col("_total") > 0,
                F.expr(
                    f"(cast({units_col} as decimal(38,0)) * cast(_w as decimal(38,0)))"
                    " div cast(_total as decimal(38,0))"
                ),
            ).otherwise(F.lit(0).cast("bigint")),
        )
        .withColumn("_first", F.row_number().over(w.orderBy(*first_order)) == 1)
        .withColumn("_given", F.sum("_share").over(w))
    )
    return staged.withColumn(
        out_col,
        F.col("_share") + F.when(F.col("_first"), F.col(units_col) - F.col("_given")).otherwise(F.lit(0)),
    ).drop("_w", "_total", "_share", "_first", "_given")


def exact_sum(*amounts: Column) -> Column:
    """Exact sum of a few amounts as ``decimal(38,10)``.

    Adding two ``decimal(38,10)`` values directly makes Spark drop the tenth decimal place to fit
    the wider result type; narrowing the operands first keeps every place (amounts stay far below
    the 10^26 that the narrower type holds).
    """
    narrow = f"decimal({38 - len(amounts)},10)"
    total = amounts[0].cast(narrow)
    for a in amounts[1:]:
        total = total + a.cast(narrow)
    return total.cast(AMOUNT_TYPE)


def exact_diff(a: Column, b: Column) -> Column:
    """Exact ``a - b`` as ``decimal(38,10)``."""
    return exact_sum(a, -b.cast("decimal(36,10)"))
