"""DuckDB SQL reference queries for the market jobs."""

from pricetide.jobs.common_sql import expand_template, parse_number_sql

_PRICE = parse_number_sql("replace(price_text, ',', '')")

PARSED_QUOTES = f"""
    select quote_id, feed_id,
           if(regexp_full_match(date_text, '[0-9][0-9]-[0-9][0-9]-(19|20|21)[0-9][0-9]'),
              try_strptime(date_text, '%d-%m-%Y')::date, null) as quote_date,
           {_PRICE} as price
    from market_quotes
"""

USABLE_QUOTES = f"select distinct * from ({PARSED_QUOTES}) where quote_date is not null and price is not null"

MONTHLY_CLOSES = f"""
    select feed_id, date_trunc('month', quote_date)::date as month_start, quote_id,
           quote_date as close_date, price as close_price
    from ({USABLE_QUOTES})
    qualify row_number() over (partition by feed_id, month_start order by quote_date desc, quote_id desc) = 1
"""

_ECONOMY_FEED_CTE = (
    "@ as materialized (select * from economies join closes on feed_id = @_feed_id)"
)

ECONOMY_PRICES = f"""
    with closes as materialized ({MONTHLY_CLOSES}), {expand_template(_ECONOMY_FEED_CTE, ["fx", "crude", "commodity"])}
    select economy_id, month_start, fx.close_price as fx_price, crude.close_price as crude_price,
           commodity.close_price as commodity_index
    from fx join crude using (economy_id, month_start) join commodity using (economy_id, month_start)
"""

FEED_QUALITY = f"""
    select feed_id, count(distinct quote_id) as quote_count, count(*) - quote_count as repeated_rows,
           count(distinct quote_id) filter (quote_date is null) as bad_dates,
           count(distinct quote_id) filter (price is null) as bad_prices,
           min(usable_month) as first_month, max(usable_month) as last_month,
           coalesce(datediff('month', first_month, last_month) + 1 - count(distinct usable_month), 0) as missing_months
    from (
        select *, if(price is null, null, date_trunc('month', quote_date)::date) as usable_month from ({PARSED_QUOTES})
    )
    group by feed_id
"""

_WINDOW_FRAME = "over (feed rows between @ preceding and 1 preceding)"
_ROLLING_TEMPLATE = f"""
    if(row_number() over feed > @, avg(price) {_WINDOW_FRAME}, null) as rolling_mean_@,
    if(row_number() over feed > @, stddev_samp(price) {_WINDOW_FRAME}, null) as rolling_std_@
"""

ROLLING_STATISTICS = f"""
    select *, {expand_template(_ROLLING_TEMPLATE, [3, 6, 12])}
    from ({USABLE_QUOTES})
    window feed as (partition by feed_id order by quote_date, quote_id)
"""
