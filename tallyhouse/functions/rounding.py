"""Fixed-point rounding of values and means, half away from zero.

Binary floating point puts the mean of 1.00 and 1.01 just below 1.005, and its sums depend on row order. Spark's
decimal type avoids both problems, but makes the gold aggregation several times slower. Values are therefore scaled
by a power of ten to integers. Doubles add integers exactly, so results are exact while a group's scaled total is
below 2**50; beyond that they lose precision instead of overflowing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND_DECIMALS = 2
MEASURED_DECIMALS = 6


def rounded_mean(column: str, decimals: int) -> Column:
    """Average the non-null values, or return null if there are none. Inputs and result have `decimals` places."""
    return _from_scaled(f"avg(rint({column} * 1E{decimals}))", decimals)


def scaled_value_sql(column: str, input_decimals: int) -> str:
    """Return SQL that scales a value by 10**input_decimals."""
    return _to_scaled(column, input_decimals) if input_decimals else f"double({column})"


def scaled_sum_sql(column: str, input_decimals: int) -> str:
    """Return SQL that sums the scaled values. Sums with the same scale can be added together."""
    return f"sum({scaled_value_sql(column, input_decimals)})"


def mean_from_scaled_sum(
    scaled_sum: str, count: str, decimals: int, input_decimals: int
) -> Column:
    """Compute the mean of `count` values from their `scaled_sum_sql` total, rounded to `decimals` places."""
    return _from_scaled(
        f"try_divide({scaled_sum}, {count} * 1E{input_decimals - decimals})", decimals
    )


def round_fixed_point(value: str, decimals: int, input_decimals: int) -> Column:
    """Round a column or aggregate with up to `input_decimals` places to `decimals` places."""
    return _from_scaled(
        f"{_to_scaled(value, input_decimals)} / 1E{input_decimals - decimals}", decimals
    )


def _to_scaled(value: str, decimals: int) -> str:
    """Return SQL that scales a value to an integer. Values with more than `decimals` places keep their fraction."""
    scaled = f"{value} * 1E{decimals}"
    return f"if(rint({scaled}) / 1E{decimals} = {value}, rint({scaled}), {scaled})"


def _from_scaled(scaled: str, decimals: int) -> Column:
    # `rint` alone rounds half to even. Adding zero normalizes -0.0 to 0.0.
    rounded = f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled}))"
    return expr(f"{rounded} / 1E{decimals} + 0D")
