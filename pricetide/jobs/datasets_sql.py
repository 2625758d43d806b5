"""DuckDB reference queries for the dataset jobs."""

from pricetide.jobs.common_sql import expand_template, interpolate_sql
from pricetide.jobs.index_series_sql import BASKET_MEANS, DEDUPLICATED_FACTS
from pricetide.jobs.market_sql import ECONOMY_PRICES
from pricetide.sources.tables import INDEX_COLUMNS, INFLATION_COLUMNS, MONTHLY_VALUES


def _pivot_indices(monthly_query: str, keys: list[str]) -> str:
    def build_join_condition(table_alias: str) -> str:
        return expand_template(
            f"food.@ is not distinct from {table_alias}.@",
            [*keys, "month_start"],
            " and ",
        )

    return f"""
        with overall as (select * from ({monthly_query}) where subgroup = group_name || '-Overall')
        select {expand_template("food.@", keys)}, food.month_start,
               {expand_template("@.index_value as @_index", ["food", "fuel", "general"])},
               {expand_template("@.inflation as @_inflation", ["food", "fuel", "general"])}
        from overall food
        join overall fuel on fuel.group_name = 'Fuel and Light' and {build_join_condition("fuel")}
        join overall general on general.group_name = 'General' and {build_join_condition("general")}
        where food.group_name = 'Consumer Food Price'
    """


def _join_prices(indices_query: str) -> str:
    # Materialize both CTEs: joining them as plain subqueries returns no rows in DuckDB 2.0.
    return f"""
        with indices as materialized ({indices_query}), prices as materialized ({ECONOMY_PRICES})
        select * from indices join prices using (economy_id, month_start)
    """


def _build_modelling_query(indices_query: str, partition_by: str) -> str:
    joined_query = f"{_join_prices(indices_query)} where year(month_start) > 2011"
    interpolated_query = interpolate_sql(
        joined_query, partition_by, "month_start", INFLATION_COLUMNS
    )
    return f"select * from ({interpolated_query}) where {expand_template('@ is not null', MONTHLY_VALUES, ' and ')}"


def _build_dataset_query(indices_query: str) -> str:
    return f"""
        select economy_id, year(month_start)::int as ref_year, month(month_start)::int as month_code,
               {expand_template("@", MONTHLY_VALUES)}
        from ({_build_modelling_query(indices_query, "economy_id")})
    """


_STATE_KEYS = ["economy_id", "state_name", "sector"]
_OFFICIAL_ROWS = f"select * from ({DEDUPLICATED_FACTS}) where state_name = 'National' and sector = 'Combined'"
_MEAN_ROWS = f"select *, mean_index as index_value, mean_inflation as inflation from ({BASKET_MEANS})"

OFFICIAL_INDICES = _pivot_indices(_OFFICIAL_ROWS, ["economy_id"])
OFFICIAL_INDICES_WITH_PRICES = _join_prices(OFFICIAL_INDICES)
OFFICIAL_DATASET = _build_dataset_query(OFFICIAL_INDICES)
LEGACY_INDICES = _pivot_indices(_MEAN_ROWS, ["economy_id"])
LEGACY_DATASET = _build_dataset_query(LEGACY_INDICES)
STATE_DATASETS = _build_modelling_query(
    _pivot_indices(DEDUPLICATED_FACTS, _STATE_KEYS), expand_template("@", _STATE_KEYS)
)

_DIFF_COLUMNS = expand_template(
    "legacy.@ - official.@ as @", [*INDEX_COLUMNS, *INFLATION_COLUMNS]
)

LEGACY_DIFFERENCES = f"""
    with official as materialized ({OFFICIAL_DATASET}), legacy as materialized ({LEGACY_DATASET}),
    gaps as (
        select economy_id, {_DIFF_COLUMNS}
        from official join legacy using (economy_id, ref_year, month_code)
    )
    select economy_id, column_name, count(*) as month_count,
           avg(gap) as mean_gap, avg(abs(gap)) as mean_abs_gap, max(abs(gap)) as max_abs_gap
    from (unpivot gaps on columns(* exclude (economy_id)) into name column_name value gap)
    group by all
"""

_EARLY_DATASET = OFFICIAL_DATASET.replace("cpi_facts", "early_facts").replace(
    "market_quotes", "early_quotes"
)

REFRESHED_DATASET = f"""
    with early_facts as (select * from cpi_facts where released_at < timestamp '2025-01-01'),
    early_quotes as (select * from market_quotes where received_at < timestamp '2025-01-01'),
    early as materialized ({_EARLY_DATASET}), latest as materialized ({OFFICIAL_DATASET})
    select latest.*,
           case when early.general_index is null then 'inserted'
                when {expand_template("abs(latest.@ - early.@) > 1e-9", MONTHLY_VALUES, " or ")} then 'updated'
                else 'unchanged' end as change_type
    from latest left join early using (economy_id, ref_year, month_code)
"""
