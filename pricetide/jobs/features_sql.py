"""DuckDB reference queries for the feature and split jobs."""

from pricetide.jobs.common_sql import expand_template
from pricetide.jobs.inspection_sql import (
    INDICATORS,
    MODELLING_COLUMNS,
    VALIDATION_RESULTS,
)
from pricetide.plans.features import FeatureSet

FEATURE_NAMES = FeatureSet().names

_INDICATOR_FEATURES_TEMPLATE = """
    lag(@, 1) over series as @_lag_1, lag(@, 3) over series as @_lag_3, lag(@, 6) over series as @_lag_6,
    (@ / nullif(@_lag_1, 0) - 1) * 100 as @_pct_change_1, (@ / nullif(@_lag_3, 0) - 1) * 100 as @_pct_change_3
"""
_WINDOW_FRAME = "over (series rows between @ preceding and 1 preceding)"
_ROLLING_TEMPLATE = f"""
    if(row_number() over series > @, avg(general_inflation) {_WINDOW_FRAME}, null) as rolling_mean_@,
    if(row_number() over series > @, stddev_samp(general_inflation) {_WINDOW_FRAME}, null) as rolling_std_@
"""

_UNFILTERED_FEATURE_ROWS = f"""
    select series_id, month_start, general_inflation, {expand_template("@", INDICATORS)},
           {expand_template("lag(general_inflation, @) over series as inflation_lag_@", [1, 2, 3, 6, 12])},
           {expand_template(_INDICATOR_FEATURES_TEMPLATE, INDICATORS)}, {expand_template(_ROLLING_TEMPLATE, [3, 6, 12])},
           sin(2 * pi() * month_code / 12) as month_sin, cos(2 * pi() * month_code / 12) as month_cos
    from ({MODELLING_COLUMNS})
    where series_id in (select series_id from ({VALIDATION_RESULTS}) where status = 'ok')
    window series as (partition by series_id order by month_start)
"""

FEATURE_ROWS = (
    f"select * from ({_UNFILTERED_FEATURE_ROWS}) where columns(*) is not null"
)

# Feature rows with their row number within the series (pos) and offset from its end (age, 0 for the latest row).
NUMBERED_ROWS = f"""
    select *, row_number() over (partition by series_id order by month_start) as pos,
           count(*) over (partition by series_id) as size, size - pos as age
    from ({FEATURE_ROWS})
"""

BACKTEST_ROWS = f"select * from ({NUMBERED_ROWS}) where size >= 73"

FAMILY_COUNTS = f"""
    with nulls as (select {expand_template("count(*) - count(@) as @", FEATURE_NAMES)} from ({_UNFILTERED_FEATURE_ROWS}))
    select case when feature in {tuple(INDICATORS)} then 'Raw Indicator'
                when starts_with(feature, 'inflation_lag_') then 'Target Lag'
                when contains(feature, '_lag_') then 'Indicator Lag'
                when contains(feature, '_pct_change_') then 'Indicator Change'
                when starts_with(feature, 'rolling_') then 'Target Rolling Statistic'
                else 'Seasonality' end as family,
           count(*) as feature_count, sum(cells)::bigint as null_cells
    from (unpivot nulls on columns(*) into name feature value cells)
    group by all
"""

SLICE_SUMMARY = f"""
    select series_id, if(age < 24, 'holdout', 'training') as slice_name, count(*) as row_count,
           strftime(min(month_start), '%Y-%m') as first_month, strftime(max(month_start), '%Y-%m') as last_month,
           max(size) >= 73 as can_backtest
    from ({NUMBERED_ROWS})
    group by all
"""

FOLD_LAYOUT = f"""
    select series_id, fold, size - 24 - 12 * (5 - fold) as train_rows, min(month_start) as train_start,
           max(month_start) filter (age = 84 - 12 * fold) as train_end,
           max(month_start) filter (age = 83 - 12 * fold) as test_start,
           max(month_start) filter (age = 72 - 12 * fold) as test_end
    from (select *, unnest([1, 2, 3, 4]) as fold from ({BACKTEST_ROWS}))
    group by series_id, fold, size
"""

_MEDIANS = expand_template(
    "median(@) filter (ref_year < 2024) over (partition by series_id) as @_median",
    INDICATORS,
)

IMPUTED_INDICATORS = f"""
    select series_id, month_start, {expand_template("coalesce(m.@, @_median) as @", INDICATORS)},
           {expand_template("(m.@ is null and @_median is not null)::int", INDICATORS, " + ")} as filled_cells
    from (select *, {_MEDIANS} from ({MODELLING_COLUMNS}) where month_start is not null) m
"""

STANDARDIZED_FEATURES = f"""
    with feature_rows as materialized ({BACKTEST_ROWS}),
    training as (
        select series_id, {expand_template("avg(@) as @_mean, if(min(@) = max(@), 1, stddev_pop(@)) as @_scale", FEATURE_NAMES)}
        from feature_rows
        where age >= 24
        group by series_id
    )
    select series_id, month_start, age < 24 as is_holdout, {expand_template("(@ - @_mean) / @_scale as @", FEATURE_NAMES)}
    from feature_rows join training using (series_id)
"""
