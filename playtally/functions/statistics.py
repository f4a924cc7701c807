"""Variances and tail probabilities.

Spark SQL has no distribution functions, so tail probabilities use the special functions in Apache Commons
Math, which ships with Spark. They are intended for rows that are already aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, any_null, as_column

MIN_P_VALUE = 1e-12


def sample_variance(value: Column) -> Column:
    """Aggregate function: return the sample variance, exactly 0 for equal values and null for fewer than two."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(~any_null(double_args), result.cast("double"))


def chi_square_upper_tail(
    chi2: ColumnOrName, degrees_of_freedom: Column | int = 1
) -> Column:
    """Return P(X >= chi2) for a chi-square distribution."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", F.lit(degrees_of_freedom / 2), as_column(chi2) / 2
    )


def f_upper_tail(
    f: ColumnOrName, numerator_dof: ColumnOrName, denominator_dof: ColumnOrName
) -> Column:
    """Return P(F >= f) for an F-distribution. The degrees of freedom may be fractional."""
    f, dfn, dfd = map(as_column, (f, numerator_dof, denominator_dof))
    return _call_special_function(
        "Beta", "regularizedBeta", dfd / (dfd + dfn * f), dfd / 2, dfn / 2
    )


def normal_lower_tail(z: ColumnOrName) -> Column:
    """Return P(Z <= z) for the standard normal distribution."""
    return _call_special_function("Erf", "erfc", as_column(z) / -math.sqrt(2)) / 2


def t_two_sided(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return P(|T| >= |t|) for Student's t-distribution. The degrees of freedom may be fractional."""
    t = as_column(t)
    dof = as_column(degrees_of_freedom)
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def t_lower_tail(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return P(T <= t) for Student's t-distribution."""
    one_sided_p = t_two_sided(t, degrees_of_freedom) / 2
    return F.when(as_column(t) < 0, one_sided_p).otherwise(1 - one_sided_p)


def binomial_lower_tail(
    successes: ColumnOrName, trials: ColumnOrName, probability: float
) -> Column:
    """Return the exact P(X <= successes) for a binomial distribution, without a normal approximation."""
    successes = as_column(successes)
    trials = as_column(trials)
    tail = _call_special_function(
        "Beta",
        "regularizedBeta",
        F.lit(1 - probability),
        trials - successes,
        successes + 1,
    )
    return F.when(successes >= trials, 1.0).otherwise(tail)


def zero_negligible_p_value(p_value: Column) -> Column:
    """Replace p-values below `MIN_P_VALUE` with 0."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
