"""Tail probabilities computed with the Commons Math special functions bundled with Spark.

The calls use reflection, which is fast enough for one row per feature but not one per employee.
"""

_COMMONS_MATH_PACKAGE = "org.apache.commons.math3.special"
_MIN_P_VALUE = 1e-300


def chi_square_tail(chi2: str, dof: str) -> str:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom."""
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", f"{dof} / 2", f"{chi2} / 2"
    )
    return f"IF({dof} = 0, 1D, {_flush_to_zero(tail)})"


def correlation_p_value(r: str, n: str) -> str:
    """Return the two-sided Student's t-test p-value for Pearson's ``r`` over ``n`` pairs."""
    r_squared = f"{r} * {r}"
    half_dof = f"({n} - 2) / 2"
    tail = _call_special_function(
        "Beta", "regularizedBeta", f"1 - {r_squared}", half_dof, "0.5"
    )
    # For very small r, 1 - r * r loses precision, so use the complement instead.
    complement = _call_special_function(
        "Beta", "regularizedBeta", r_squared, "0.5", half_dof
    )
    return f"""CASE WHEN {r} IS NULL OR {n} < 3 THEN NULL
                    WHEN {r_squared} >= 1 THEN 0D
                    WHEN {r_squared} * {n} < 1 THEN 1 - {complement}
                    ELSE {_flush_to_zero(tail)} END"""


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(reflect('{_COMMONS_MATH_PACKAGE}.{class_name}', '{method}', {double_args}))"


def _flush_to_zero(probability: str) -> str:
    return f"IF({probability} < {_MIN_P_VALUE}, 0D, {probability})"
