"""DuckDB SQL fragments shared by the plans' reference queries."""

from __future__ import annotations


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a quotient rounded half away from zero to `scale` decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend, divisor = (
        f"(({term}) * 100)::HUGEINT" for term in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30, 0)"
    )
    return (
        f"({unscaled_value} * {10**-scale:.{scale}f})::DECIMAL({20 + scale}, {scale})"
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 when no rows match."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(22, 2)"


def _upper_tail(log_density: str, lower_bound: str) -> str:
    """Return SQL that integrates a density in x from `lower_bound` to infinity by double-exponential quadrature."""
    offset = "exp(pi() / 2 * sinh(k / 64))"
    density = f"exp({log_density.format(x=f'({lower_bound} + {offset})')})"
    return f"list_sum([{density} * {offset} * pi() / 2 * cosh(k / 64) / 64 FOR k IN range(-256, 257)])"


def normal_tail(z: str) -> str:
    """Return SQL for P(Z >= |z|) under the standard normal distribution."""
    return _upper_tail("-pow({x}, 2) / 2 - ln(2 * pi()) / 2", f"abs({z})")


def t_tail(t: str, dof: str) -> str:
    """Return SQL for P(T >= |t|) under Student's t-distribution with `dof` degrees of freedom."""
    log_norm_const = (
        f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    )
    return _upper_tail(
        f"{log_norm_const} - ({dof} + 1) / 2 * ln(1 + pow({{x}}, 2) / {dof})",
        f"abs({t})",
    )


def f_tail(f: str, numerator_dof: str, denominator_dof: str) -> str:
    """Return SQL for P(F >= f) under the F-distribution."""
    a = f"(({numerator_dof}) / 2)"
    b = f"(({denominator_dof}) / 2)"
    log_norm_const = f"lgamma({a} + {b}) - lgamma({a}) - lgamma({b})"
    return _upper_tail(
        f"{log_norm_const} + ({a} - 1) * ln({{x}}) - ({a} + {b}) * ln(1 + {{x}})",
        f"{f} * {a} / {b}",
    )


def p_value(probability: str) -> str:
    """Return SQL for a p-value, reporting values below 1e-12 as 0."""
    return f"CASE WHEN {probability} < 1e-12 THEN 0 ELSE {probability} END"


def calendar(relation: str) -> str:
    """Return SQL for a date spine from a relation's earliest `day` to its latest."""
    return f"(SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {relation})"


PLAYS = "(SELECT *, session_start::DATE AS day, date_trunc('month', day)::DATE AS month FROM play_sessions)"
EVENTS = "(SELECT *, event_time::DATE AS day, date_trunc('month', day)::DATE AS month FROM money_events)"
PURCHASES = f"(FROM {EVENTS} WHERE event_type = 'purchase')"
LAST_SESSION_DAY = "(SELECT max(session_start)::DATE FROM play_sessions)"
LAST_EVENT_DAY = "(SELECT max(event_time)::DATE FROM money_events)"
SESSION_CALENDAR = calendar(PLAYS)
SUMS_BY_TYPE = f"""
{total("amount", "event_type = 'deposit'")} AS deposits_sum,
{total("amount", "event_type = 'purchase'")} AS purchases_sum,
{total("amount", "event_type = 'bonus'")} AS bonuses_sum,
{total("amount", "event_type = 'redeem'")} AS redeems_sum
"""
SESSION_MINUTES = "((epoch_us(session_end) - epoch_us(session_start)) / 6e7)"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DECIMAL(12, 2)": r"[+-]?\d+(\.\d+)?",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN + r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}


def try_parse(text: str, sql_type: str) -> str:
    """Return SQL that casts `text` to `sql_type`, yielding null if its format is invalid for that type."""
    if sql_type == "VARCHAR":
        return text
    is_valid = f"regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}') AND {text} NOT LIKE '0000-%'"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {sql_type}) END"


def daily_kpis(sessions: str, events: str, by: str = "") -> str:
    """Return SQL that aggregates the `sessions` and `events` relations into daily KPIs.

    `by` lists the leading grouping columns, each followed by a comma.
    """
    purchases_sum = total("amount", "event_type = 'purchase'")
    return f"""
    SELECT {by} coalesce(session_start, event_time)::DATE AS day,
           count(DISTINCT user_id) FILTER (session_start IS NOT NULL) AS dau,
           {purchases_sum} AS purchases_sum,
           {total("amount", "event_type = 'deposit'")} AS deposits_sum,
           {total("revenue")} AS revenue_sum,
           {ratio(purchases_sum, "dau", 2)} AS arpdau
    FROM (FROM {sessions} UNION ALL BY NAME FROM {events})
    GROUP BY {by} day
    """


def describe(column: str) -> str:
    """Return a SELECT list of descriptive statistics for a numeric column."""
    as_double = f"{column}::DOUBLE"
    quartiles = ", ".join(
        f"quantile_cont({as_double}, 0.{p}) AS p{p}" for p in (25, 50, 75)
    )
    return (
        f"avg({column})::DOUBLE AS mean, stddev_samp({as_double}) AS std, min({as_double}) AS min, "
        f"{quartiles}, max({as_double}) AS max"
    )
