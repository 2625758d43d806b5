"""DuckDB SQL reference queries for the sector jobs."""

from pricetide.functions.dates import MONTH_NAMES
from pricetide.jobs.common_sql import (
    expand_template,
    finite_table_sql,
    interpolate_sql,
    parse_number_sql,
    trim_sql,
)
from pricetide.sources.tables import MONTH_PRICE_COLUMNS, SECTOR_MEASURES

PARSED_PANEL = f"""
    select row_id, area_id, sector, try_cast({trim_sql("year_text")} as int) as ref_year, repaired as month_name,
           make_date(ref_year, list_position({list(map(str.lower, MONTH_NAMES))}, lower(repaired)), 1) as month_start,
           {expand_template(parse_number_sql("@") + " as @", SECTOR_MEASURES)}
    from (select *, regexp_replace({trim_sql("month_name")}, '^Marcrh$', 'March') as repaired from sector_panel)
    where regexp_full_match({trim_sql("year_text")}, '(19|20|21)[0-9][0-9]')
"""

CLEAN_PANEL = interpolate_sql(
    PARSED_PANEL,
    "area_id, sector",
    "month_start nulls last, row_id",
    SECTOR_MEASURES,
    True,
)

_NULL_COUNTS_TEMPLATE = """
    select p.area_id, p.sector, '@' as measure_name, count(*) as row_count,
           count(*) - count(p.@) as missing_before, count(*) - count(c.@) as missing_after
    from parsed p join clean c using (row_id)
    group by all
"""

NULL_COUNTS = f"""
    with parsed as materialized ({PARSED_PANEL}), clean as materialized ({CLEAN_PANEL})
    {expand_template(_NULL_COUNTS_TEMPLATE, SECTOR_MEASURES, " union all ")}
"""

DATASET_PROFILES = f"""
    select case sector when 'Rural' then 'rural' when 'Urban' then 'urban' else 'combined' end as dataset, area_id,
           count(*) as row_count, min(month_start) as first_month, max(month_start) as last_month,
           if(sector = 'Rural', 26, 27) as measure_columns,
           {expand_template("count(@)", SECTOR_MEASURES, " + ")} - if(sector = 'Rural', count(housing), 0) as value_cells,
           avg(general_index) as general_mean
    from ({CLEAN_PANEL})
    where sector in ('Rural', 'Urban', 'Rural+Urban')
    group by sector, area_id
"""

_DATED_INDICATORS = f"""
    select row_id, area_id, sector, ref_year, month_name, month_start,
           food_beverages as food_index, fuel_light as fuel_index,
           list_avg([cereals, pulses, vegetables, fruits, oils_fats, sugar, spices]) as commodity_index,
           general_index as cpi_index
    from ({CLEAN_PANEL})
"""

INDICATORS = f"select * exclude (month_start) from ({_DATED_INDICATORS})"
COMMODITY_INDICES = (
    f"select * exclude (food_index, fuel_index, cpi_index) from ({INDICATORS})"
)

PRICE_INDICES = f"""
    select *, price / nullif(avg(price) filter (ref_year = 2013) over product, 0) * 100 as price_index
    from (
        select row_id, area_id, product_name, ref_year, unnest({list(MONTH_PRICE_COLUMNS)}) as month_name,
               unnest([{expand_template("@", MONTH_PRICE_COLUMNS.values())}]) as price
        from {finite_table_sql("yearly_prices", MONTH_PRICE_COLUMNS.values())}
    )
    window product as (partition by area_id, product_name)
"""

INDICATORS_WITH_CRUDE = f"""
    with crude as (
        select area_id, ref_year, month_name, avg(price_index) as crude_index
        from ({PRICE_INDICES})
        where product_name = 'crude oil'
        group by all
    )
    select i.* exclude (ref_year, month_name), crude_index
    from ({_DATED_INDICATORS}) i
    left join crude c
        on c.area_id = i.area_id and c.ref_year = i.ref_year and c.month_name = strftime(i.month_start, '%b')
"""

STORED_ROW_COUNTS = f"""
    with clean as materialized ({CLEAN_PANEL}),
    usable as (
        select area_id, sector
        from clean
        where month_start is not null and sector in ('Rural', 'Urban', 'Rural+Urban')
        qualify count(nullif(general_index, 0)) over (
            partition by area_id, sector order by month_start, row_id rows between 3 preceding and 1 preceding
        ) = 3
    ),
    stored as (
        select unnest(['clean', 'commodity', 'indicators']) as output_name, area_id from clean
        union all
        select case sector when 'Rural' then 'rural' when 'Urban' then 'urban' when 'Rural+Urban' then 'combined' end,
               area_id
        from clean
        union all
        select 'forecasts', area_id from usable qualify row_number() over (partition by area_id, sector) > 100
        union all
        select 'price_index', area_id from ({PRICE_INDICES})
    )
    select output_name, area_id, count(*) as row_count from stored where output_name is not null group by all
"""
