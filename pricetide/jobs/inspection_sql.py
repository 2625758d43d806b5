"""DuckDB SQL reference queries for the inspection jobs."""

from pricetide.jobs.common_sql import MONTH_START, expand_template, finite_table_sql
from pricetide.sources.tables import MONTHLY_VALUES

INDICATORS = ["food_index", "fuel_index", "crude_price", "commodity_index"]
_MEASURES = ["general_inflation", *INDICATORS]
_COLUMNS = ["ref_year", "month_code", *_MEASURES]

MODELLING_COLUMNS = f"""
    select series_id, ref_year, month_code, {MONTH_START} as month_start, {expand_template("@", _MEASURES)}
    from {finite_table_sql("monthly_series", MONTHLY_VALUES)}
"""

VALIDATION_RESULTS = f"""
    select series_id, count(*) as row_count,
           case when count(month_start) < count(*) then 'bad_month'
                when count(distinct month_start) < count(*) then 'duplicate'
                when least({expand_template("count(@)", _MEASURES)}) < count(*) then 'missing_value'
                when datediff('month', min(month_start), max(month_start)) >= count(*) then 'gap'
                else 'ok' end as status
    from ({MODELLING_COLUMNS})
    group by series_id
"""

QUALITY_SUMMARY = f"""
    select series_id, count(*) as row_count,
           strftime(min(month_start), '%Y-%m') as first_month, strftime(max(month_start), '%Y-%m') as last_month,
           count(*) - count(distinct [ref_year, month_code]) as duplicate_rows,
           {expand_template("count(*) - count(@)", _COLUMNS, " + ")} as missing_cells,
           count(distinct month_start) = count(*)
               and datediff('month', min(month_start), max(month_start)) + 1 = count(*) as is_continuous
    from ({MODELLING_COLUMNS})
    group by series_id
"""

_NAMES = f"unnest({_COLUMNS})"
_VALUES = f"unnest([{expand_template('@::double', _COLUMNS)}])"

SUMMARY_STATISTICS = f"""
    select series_id, column_name, count(x) as value_count, avg(x) as mean_value, stddev_samp(x) as std_value,
           min(x) as min_value, {expand_template("quantile_cont(x, 0.@) as q@", [25, 50, 75])}, max(x) as max_value
    from (select series_id, {_NAMES} as column_name, {_VALUES} as x from ({MODELLING_COLUMNS}))
    group by all
"""

CORRELATIONS = f"""
    with singles as (select *, {_NAMES} as column_a, {_VALUES} as x from ({MODELLING_COLUMNS})),
    pairs as (select series_id, column_a, x, {_NAMES} as column_b, {_VALUES} as y from singles)
    select series_id, column_a, column_b, count(x + y) as pair_count,
           if(count(distinct x) filter (y is not null) > 1 and count(distinct y) filter (x is not null) > 1,
              corr(x, y), null) as correlation
    from pairs
    group by all
"""
