"""DuckDB SQL reference queries for the index series jobs."""

from pricetide.jobs.common_sql import (
    MONTH_START,
    VALID_MONTH,
    expand_template,
    finite_table_sql,
    interpolate_sql,
)
from pricetide.plans.index_series import INDEX_KEYS

KEYS = ", ".join(INDEX_KEYS)
SERIES_JOIN_CONDITION = expand_template(
    "a.@ is not distinct from b.@", INDEX_KEYS, " and "
)
FACTS = f"(select *, {MONTH_START} as month_start from {finite_table_sql('cpi_facts', ['index_value', 'inflation'])})"
DATED_FACTS = f"(select * from {FACTS} where {VALID_MONTH})"

DEDUPLICATED_FACTS = f"""
    select {KEYS}, month_start, row_id, index_value, inflation
    from {DATED_FACTS}
    qualify row_number() over (partition by {KEYS}, month_start order by inflation is null, row_id) = 1
"""

MISSING_MONTHS = f"""
    select {KEYS}, unnest(generate_series(min(month_start), max(month_start), interval 1 month))::date as month_start
    from {DATED_FACTS}
    group by {KEYS}
    except
    select {KEYS}, month_start from {DATED_FACTS}
"""

DUPLICATE_MONTHS = f"""
    select {KEYS}, month_start, count(*) - 1 as extra_rows, count(inflation) as rows_with_inflation,
           count(distinct [index_value, inflation]) > 1 as is_conflicting
    from {DATED_FACTS}
    group by all
    having count(*) > 1
"""

HEAD_AND_TAIL = f"""
    select {KEYS}, month_start, (row_number() over (partition by {KEYS} order by month_start))::int as row_no,
           row_no <= 5 as in_head, row_number() over (partition by {KEYS} order by month_start desc) <= 12 as in_tail,
           index_value, inflation
    from ({DEDUPLICATED_FACTS})
    qualify in_head or in_tail
"""

BASKET_MEANS = f"""
    select economy_id, group_name, subgroup, month_start,
           count(*) as row_count, avg(index_value) as mean_index, avg(inflation) as mean_inflation
    from {DATED_FACTS}
    group by all
"""

_INTERPOLATION_INPUT = (
    f"select *, inflation as inflation_filled from ({DEDUPLICATED_FACTS})"
)

INTERPOLATED_RATES = f"""
    select row_id, economy_id, month_start, inflation_filled,
           inflation is null and inflation_filled is not null as was_filled
    from ({interpolate_sql(_INTERPOLATION_INPUT, KEYS, "month_start", ["inflation_filled"])})
"""

FORWARD_FILLED_LEVELS = f"""
    select row_id, economy_id, month_start,
           last_value(index_value ignore nulls) over (partition by {KEYS} order by month_start) as forward_value,
           last_value(index_value ignore nulls) over (partition by {KEYS} order by month_start desc) as backward_value,
           coalesce(forward_value, backward_value) as filled_value
    from ({DEDUPLICATED_FACTS})
"""

INDEX_CHANGES = f"""
    select row_id, economy_id, month_start, lag(index_value) over series as previous_index,
           {expand_template("(index_value / nullif(lag(index_value, @) over series, 0) - 1) * 100 as pct_change_@", [1, 3])},
           datediff('month', lag(month_start) over series, month_start)::int as months_since_previous
    from ({DEDUPLICATED_FACTS})
    window series as (partition by {KEYS} order by month_start)
"""

REBASED_SERIES = f"""
    select row_id, economy_id, month_start,
           avg(index_value) filter (year(month_start) = 2013) over (partition by {KEYS}) as base_value,
           index_value / nullif(base_value, 0) * 100 as rebased_index
    from ({DEDUPLICATED_FACTS})
"""

RATE_CONSISTENCY = f"""
    with months as ({DEDUPLICATED_FACTS}),
    compared as (
        select a.*, abs(a.inflation - (a.index_value / nullif(b.index_value, 0) - 1) * 100) as gap
        from months a left join months b on {SERIES_JOIN_CONDITION} and b.month_start = a.month_start - interval 12 month
    )
    select {KEYS}, count(*) as month_count, count(gap) as months_compared, avg(gap) as mean_gap, max(gap) as max_gap
    from compared
    group by all
"""
