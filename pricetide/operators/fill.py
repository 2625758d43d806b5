"""Null filling for series: linear interpolation, forward fill and backward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from pricetide.operators.series import BLOCK, POSITION, Series, number_rows_distributed
from pricetide.runtime import task_count_by_cores

# Per direction: the block sort order, and the aggregate that picks the value a block carries into the following one.
_FILL_DIRECTIONS = {"previous": ("asc", "max_by"), "next": ("desc", "min_by")}


def _with_nearest_non_null(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Add ``position`` and each column's previous and next non-null value, including the current row.

    The value is ``_<direction>_<column>`` and its position is ``_<direction>_<column>_at``. The next value uses
    an expanding frame in reverse order, because an unbounded following frame takes quadratic time.
    """
    position_exprs = [
        f"if(`{name}` is null, null, {POSITION}) as `{name}_at`" for name in columns
    ]
    position_col_by_col = {
        col_name: f"{name}_at" for name in columns for col_name in (name, f"{name}_at")
    }
    passthrough_cols = [f"`{name}`" for name in (*df.columns, POSITION)]

    def build_nearest_exprs(
        partition_by: str, forward_order: str = POSITION
    ) -> dict[str, str]:
        return {
            f"`_{direction}_{col_name}`": f"last(`{col_name}`, true) over "
            f"(partition by {partition_by} order by {order} rows unbounded preceding)"
            for direction, order in zip(
                _FILL_DIRECTIONS, (forward_order, f"{POSITION} desc")
            )
            for col_name in position_col_by_col
        }

    def find_by_window(short_df: DataFrame) -> DataFrame:
        numbered_df = short_df.withColumn(
            POSITION, row_number().over(series.window)
        ).selectExpr("*", *position_exprs)
        # Reuse the existing series order. Ordering by position would sort and buffer the rows again.
        series_order = ", ".join(f"`{name}` asc nulls last" for name in series.order)
        nearest_exprs = build_nearest_exprs(
            ", ".join(f"`{key}`" for key in series.keys), series_order
        )
        return numbered_df.selectExpr(
            *passthrough_cols,
            *[f"{expr} as {name}" for name, expr in nearest_exprs.items()],
        )

    def find_by_block(long_df: DataFrame) -> DataFrame:
        numbered_df = number_rows_distributed(long_df, series).selectExpr(
            "*", *position_exprs
        )
        partition_by = ", ".join(f"{BLOCK}.`{key}`" for key in series.keys)
        carryover_exprs = [
            f"last({agg_func}(`{col_name}`, `{position_col}`), true) over (partition by {partition_by} order by {BLOCK} {order} "
            f"rows between unbounded preceding and 1 preceding) as `_{direction}_{col_name}`"
            for direction, (order, agg_func) in _FILL_DIRECTIONS.items()
            for col_name, position_col in position_col_by_col.items()
        ]
        carryover_df = numbered_df.groupBy(BLOCK).agg(*map(F.expr, carryover_exprs))
        nearest_exprs = [
            f"coalesce({expr}, {name}) as {name}"
            for name, expr in build_nearest_exprs(BLOCK).items()
        ]
        return (
            numbered_df.repartition(task_count_by_cores(df.sparkSession), BLOCK)
            .join(carryover_df, BLOCK)
            .selectExpr(*passthrough_cols, *nearest_exprs)
        )

    return series.route(df, short=find_by_window, long=find_by_block)


def interpolate(
    df: DataFrame, series: Series, columns: Sequence[str], fill_leading: bool = False
) -> DataFrame:
    """Fill nulls in ``columns`` by linear interpolation on row position.

    Trailing nulls are forward-filled. Leading nulls are backward-filled only if ``fill_leading`` is set.
    Non-null values are unchanged, and an all-null column stays null.
    """

    def build_fill_expr(name: str) -> str:
        prev_value, prev_pos, next_value, next_pos = (
            f"`_{direction}_{name}{suffix}`"
            for direction in _FILL_DIRECTIONS
            for suffix in ("", "_at")
        )
        interpolated = f"{prev_value} + ({next_value} - {prev_value}) * try_divide({POSITION} - {prev_pos}, {next_pos} - {prev_pos})"
        # A non-null value is its own previous and next value, so try_divide returns null and the value is preserved.
        return f"coalesce({interpolated}, {prev_value}, {next_value if fill_leading else 'null'}) as `{name}`"

    nearest_df = _with_nearest_non_null(df, series, columns)
    return nearest_df.selectExpr(
        *[
            build_fill_expr(name) if name in columns else f"`{name}`"
            for name in df.columns
        ]
    )


def with_forward_backward_fill(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Add ``forward_value`` (``column`` forward-filled) and ``backward_value`` (``column`` backward-filled)."""
    return _with_nearest_non_null(df, series, [column]).select(
        *df.columns,
        col(f"_previous_{column}").alias("forward_value"),
        col(f"_next_{column}").alias("backward_value"),
    )
