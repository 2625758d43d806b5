"""DuckDB reference queries for the forecasts that do not require a numerical solver."""

from pricetide.jobs.common_sql import expand_template
from pricetide.jobs.features_sql import BACKTEST_ROWS, FEATURE_NAMES

ALL_NAIVE_PREDICTIONS = f"""
    select series_id, unnest(['naive', 'seasonal_naive']) as model, month_start, general_inflation as actual,
           unnest([inflation_lag_1, inflation_lag_12]) as predicted, age
    from ({BACKTEST_ROWS})
"""

NAIVE_PREDICTIONS = (
    f"select * exclude (age) from ({ALL_NAIVE_PREDICTIONS}) where age < 24"
)

NEIGHBOR_PREDICTIONS = f"""
    with feature_rows as materialized ({BACKTEST_ROWS}),
    origins as (
        select *,
               {expand_template("if(min(@) over past = max(@) over past, 1, stddev_pop(@) over past) as @_scale", FEATURE_NAMES)}
        from feature_rows
        window past as (partition by series_id order by pos rows between unbounded preceding and 1 preceding)
        qualify age < 24
    ),
    nearest as (
        select o.series_id, o.month_start, o.general_inflation as actual, t.general_inflation as neighbor_label,
               sqrt({expand_template("pow((o.@ - t.@) / @_scale, 2)", FEATURE_NAMES, " + ")}) as distance
        from origins o join feature_rows t on t.series_id = o.series_id and t.pos < o.pos
        qualify row_number() over (partition by o.series_id, o.pos order by distance, t.pos) <= 5
    )
    select series_id, month_start, actual,
           coalesce(avg(neighbor_label) filter (distance = 0),
                    sum(neighbor_label / distance) / sum(1 / distance)) as predicted
    from nearest
    group by all
"""

SAME_MONTH_MEAN_PREDICTIONS = f"""
    with feature_rows as materialized ({BACKTEST_ROWS})
    select o.series_id, o.month_start, if(o.age < 24, 'holdout', 'cv') as scheme,
           if(o.age < 24, 24 - o.age, 6 - o.age // 12)::int as split_no, o.general_inflation as actual,
           coalesce(avg(t.general_inflation) filter (month(t.month_start) = month(o.month_start)),
                    avg(t.general_inflation)) as predicted
    from feature_rows o
    join feature_rows t on t.series_id = o.series_id and if(o.age < 24, t.age > o.age, t.age // 12 > o.age // 12)
    where o.age < 72
    group by all
"""
