"""Fit and score models on every series and split in a single pass.

Each group is one series with at most one row per month. Its rows are transferred to Python once, regardless of
how many models and splits use them.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit

from pricetide.functions.numbers import total
from pricetide.models.learner import (
    CONVERGED,
    AveragingEnsemble,
    Learner,
    Model,
    PassthroughRegressor,
)
from pricetide.operators.columns import output_schema, stack_variants
from pricetide.operators.series import POSITION
from pricetide.operators.splits import TRAIN_ROWS
from pricetide.runtime import task_count_by_cores

# Errors that extreme values can raise during a fit. They must not abort other series or other fits of the same series.
_NUMERIC_FAILURES = (ArithmeticError, np.linalg.LinAlgError)


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix, with nulls as NaN."""
    return np.column_stack(
        [table[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(np.float64)


def group_by_series(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tasks_per_core: int = 1,
    skip_repartition: bool = False,
) -> GroupedData:
    """Select the required columns, repartition them across all cores and group by series.

    No shuffle occurs if the data is already partitioned that way. ``skip_repartition`` keeps the caller's partitioning.
    """
    selected_df = df.select(*dict.fromkeys([*keys, *columns]))
    if not skip_repartition:
        selected_df = selected_df.repartition(
            task_count_by_cores(df.sparkSession, tasks_per_core), *keys
        )
    return selected_df.groupBy(*keys)


def _predict_splits(
    learner: Learner, x: np.ndarray, y: np.ndarray, train_rows: np.ndarray
) -> list[pa.Array]:
    """Return each row's prediction and a message if its fit failed or did not converge."""
    predicted = np.full(len(y), np.nan)
    problems = np.full(len(y), None)
    has_training_data = train_rows > 0
    sizes = np.unique(train_rows[has_training_data]).astype(int).tolist()
    fits = {}
    with np.errstate(all="ignore"):
        # If the batched fit fails, fall back to fitting each split separately so that failures stay isolated.
        with suppress(*_NUMERIC_FAILURES):
            fits = dict(zip(sizes, learner.fit_prefixes(x, y, sizes) if sizes else []))
        for size in sizes:
            test_mask = train_rows == size
            try:
                parameters = fits[size] if fits else learner.fit(x[:size], y[:size])
                predicted[test_mask] = learner.predict(parameters, x[test_mask])
            except _NUMERIC_FAILURES as exc:
                problems[test_mask] = f"failed: {exc}"
                continue
            if not np.isfinite(predicted[test_mask]).all():
                problems[test_mask] = "failed: a prediction is not finite"
            elif not parameters.get(CONVERGED, True):
                problems[test_mask] = "not converged"
    return [
        pa.array(predicted, mask=~has_training_data),
        pa.array(problems, pa.string()),
    ]


def predict(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    models: Sequence[Model],
    carry: Sequence[str] = ("month_start",),
    tasks_per_core: int = 1,
    with_problems: bool = False,
    skip_repartition: bool = False,
) -> DataFrame:
    """Predict each row with a non-null ``train_rows`` by refitting on that many leading rows of its series.

    Returns the keys, the ``carry`` columns, ``actual`` and one column named after each model, which is null
    if there is no training data and NaN if the fit failed. Naive models and averaging ensembles are evaluated as
    column expressions, and a learner shared by several models is fitted once. ``with_problems`` adds a
    ``<model>_problem`` column that reports failed or non-converged fits. See :func:`group_by_series` for
    ``skip_repartition``.
    """
    fit_specs: list[tuple[Learner, tuple[str, ...]]] = []
    passthrough_columns = dict.fromkeys([*keys, *carry, label])

    def build_output_columns(
        learner: Learner, features: tuple[str, ...]
    ) -> tuple[Column, Column]:
        if isinstance(learner, PassthroughRegressor):
            passthrough_columns[features[0]] = None
            return col(features[0]), lit(None).cast("string")
        if isinstance(learner, AveragingEnsemble):
            values, problems = zip(
                *[build_output_columns(member, features) for member in learner.members]
            )
            return total(values) / len(values), coalesce(*problems)
        if (learner, features) not in fit_specs:
            fit_specs.append((learner, features))
        index = fit_specs.index((learner, features))
        return col(f"_fit_{index}"), col(f"_problem_{index}")

    def fit_and_predict(series: pa.Table) -> pa.Table:
        series = series.sort_by(POSITION)
        y, train_rows = to_matrix(series, [label, TRAIN_ROWS]).T
        x = {
            features: to_matrix(series, features)
            for features in {features for _, features in fit_specs}
        }
        result = series.select(list(passthrough_columns))
        for index, (learner, features) in enumerate(fit_specs):
            predicted, problems = _predict_splits(learner, x[features], y, train_rows)
            result = result.append_column(f"_fit_{index}", predicted).append_column(
                f"_problem_{index}", problems
            )
        return result.filter(series[TRAIN_ROWS].is_valid())

    model_outputs = {
        model.name: build_output_columns(model.learner, model.features)
        for model in models
    }
    predictions = [
        predicted.alias(name) for name, (predicted, _) in model_outputs.items()
    ]
    if with_problems:
        predictions += [
            problem.alias(f"{name}_problem")
            for name, (_, problem) in model_outputs.items()
        ]
    if fit_specs:
        inputs = [
            *passthrough_columns,
            POSITION,
            TRAIN_ROWS,
            *[name for _, features in fit_specs for name in features],
        ]
        fit_fields = [
            f"_fit_{index} double, _problem_{index} string"
            for index in range(len(fit_specs))
        ]
        schema = ", ".join([output_schema(df, passthrough_columns), *fit_fields])
        scored_df = group_by_series(
            df, keys, inputs, tasks_per_core, skip_repartition
        ).applyInArrow(fit_and_predict, schema)
    else:
        scored_df = df.dropna(subset=TRAIN_ROWS)
    return scored_df.select(*keys, *carry, col(label).alias("actual"), *predictions)


def unpivot_predictions(
    predictions_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Unpivot :func:`predict` output (``with_problems=True``) into rows of ``model``, ``predicted`` and ``problem``."""
    columns = {
        model.name: {"predicted": model.name, "problem": f"{model.name}_problem"}
        for model in models
    }
    id_columns = predictions_df.drop(
        *[name for fields in columns.values() for name in fields.values()]
    ).columns
    variants = {
        model: {field: col(f"`{name}`") for field, name in fields.items()}
        for model, fields in columns.items()
    }
    return predictions_df.select(*id_columns, stack_variants("model", variants))
