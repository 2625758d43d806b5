"""DuckDB SQL reference query for the leaderboard of the two naive baseline models."""

from pricetide.jobs.common_sql import expand_template
from pricetide.jobs.forecasts_sql import ALL_NAIVE_PREDICTIONS

BASELINE_LEADERBOARD = f"""
    with blocks as (
        select series_id, model, if(age < 24, 0, age // 12) as block,
               sqrt(avg(miss * miss)) as rmse, avg(abs(miss)) as mae,
               100 * avg(abs(miss) / greatest(abs(actual), pow(2, -52))) as mape,
               if(min(actual) = max(actual), bool_and(miss = 0)::double, 1 - avg(miss * miss) / var_pop(actual)) as r2
        from (select *, actual - predicted as miss from ({ALL_NAIVE_PREDICTIONS}) where age < 72)
        group by all
    ),
    figures as (
        select series_id, model, avg(rmse) filter (block > 0) as cv_rmse_mean,
               stddev_pop(rmse) filter (block > 0) as cv_rmse_std, avg(mae) filter (block > 0) as cv_mae_mean,
               {expand_template("max(@) filter (block = 0) as test_@", ["rmse", "mae", "mape", "r2"])}
        from blocks
        group by all
    )
    select series_id, model,
           (row_number() over (
               partition by series_id order by round(test_rmse, 6), round(cv_rmse_mean, 6), round(test_mae, 6), model
           ))::int as model_rank,
           * exclude (series_id, model)
    from figures
"""
