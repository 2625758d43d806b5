"""Shared SQL fragments for the DuckDB reference queries. Input tables are registered as views of the same name."""

from __future__ import annotations

from collections.abc import Iterable

VALID_MONTH = "(ref_year between 1900 and 2199 and month_code between 1 and 12)"
MONTH_START = f"case when {VALID_MONTH} then make_date(ref_year, month_code, 1) end"


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def finite_table_sql(table: str, double_columns: Iterable[str]) -> str:
    """Build a subquery on ``table`` that replaces NaN and infinities in ``double_columns`` with null."""
    return f"(select * replace ({expand_template('if(isfinite(@), @, null) as @', double_columns)}) from {table})"


def trim_sql(expr: str) -> str:
    """Build an expression that strips leading and trailing ASCII whitespace."""
    return rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Build an expression that parses a string as a finite decimal, or returns null if invalid."""
    value = f"try_cast({trim_sql(expr)} as double)"
    is_decimal = rf"regexp_full_match({trim_sql(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_decimal} and isfinite({value}), {value}, null)"


def interpolate_sql(
    query: str,
    partition_by: str,
    order_by: str,
    columns: Iterable[str],
    fill_leading: bool = False,
) -> str:
    """Build a query that linearly interpolates nulls in ``columns`` by row position and forward-fills trailing nulls."""
    prev_value = "last_value(@ ignore nulls) over behind"
    next_value = "first_value(@ ignore nulls) over ahead"
    prev_pos, next_pos = (
        expr.replace("@", "if(@ is null, null, pos)")
        for expr in (prev_value, next_value)
    )
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * (pos - {prev_pos}) / nullif({next_pos} - {prev_pos}, 0)"
    fill_template = f"coalesce(@, {interpolated}, {prev_value}, {next_value if fill_leading else 'null'}) as @"
    return f"""
        select * exclude (pos) replace ({expand_template(fill_template, columns)})
        from (select *, row_number() over (partition by {partition_by} order by {order_by}) as pos from ({query}))
        window behind as (partition by {partition_by} order by pos rows between unbounded preceding and current row),
               ahead as (partition by {partition_by} order by pos rows between current row and unbounded following)
    """
