"""Rounding, formatting and scaling of numbers."""

from collections.abc import Sequence


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    # Spark sorts NaN above infinity, so one comparison excludes NaN and both infinities.
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def count_non_null(values: Sequence[str]) -> str:
    """Count the non-null ``values`` in each row."""
    return f"({' + '.join(f'int({value} IS NOT NULL)' for value in values)})"


def mean_non_null(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"try_divide({total}, {count_non_null(values)})"


def round_rate(rate: str) -> str:
    """Round a 0-100 rate half up to 2 decimal places.

    Rounding to 10 places first removes floating-point summation error, so that 56.835 rounds the
    same way regardless of summation order.
    """
    return f"(((floor(({rate}) * 1e10 + 0.5D) + 50000000) DIV 100000000) / 100D)"


def decimal_text(value: str) -> str:
    """Format a number in fixed-point notation with up to 6 decimals and no trailing zeros."""
    fixed = f"coalesce(string(try_cast({value} AS DECIMAL(38, 6))), format_string('%.6f', {value}))"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {fixed}))"


def percent_half_even(count: str, total: str) -> str:
    """Compute a percentage, rounded half to even to 1 decimal place using integer arithmetic."""
    tenths = f"(({count} * 1000) DIV {total})"
    twice_remainder = f"2 * (({count} * 1000) % {total})"
    return f"(({tenths} + int({twice_remainder} + {tenths} % 2 > {total})) / 10D)"


def min_max_scaled(value: str, min_value: str, max_value: str) -> str:
    """Min-max scale ``value`` so that the bounds map to 0 and 1; return 0 where undefined."""
    return (
        f"coalesce(({value} - {min_value}) / nullif({max_value} - {min_value}, 0), 0D)"
    )


def match_rate(score: str, baseline: str, is_inverse: str) -> str:
    """Return a score as a percentage of its baseline, clamped to 0-100.

    Where lower is better, the score is first mirrored around the baseline. A baseline of zero
    always yields 100.
    """
    adjusted = f"IF({is_inverse}, 2 * {baseline} - {score}, {score})"
    return f"IF({baseline} = 0, 100D, greatest(0D, least(100D, 100 * {adjusted} / {baseline})))"
