"""Tests for column functions. The malformed input strings are synthetic."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from pricetide.functions import dates, numbers, text
from pricetide.functions.metrics import error_metrics
from pricetide.operators.columns import round_measures
from tests.support import setting, values

MARCH = datetime.date(2020, 3, 1)

CASES = {
    text.parse_number: {"\t1.5e1\r\n": 15.0, "-.5": -0.5, "+7.": 7.0}
    | dict.fromkeys(
        [
            "NA",
            "",
            "-",
            ".",
            "7d",
            "1f",
            "nan",
            "Infinity",
            "1e999",
            "0x10",
            "1,5",
            "1e",
            "１",
            "\xa01",
            None,
        ]
    ),
    text.parse_price: {
        " 1,234.5 ": 1234.5,
        "0": 0.0,
        "-1,0": -10.0,
        ",": None,
        "1.2.3": None,
    },
    text.trimmed: {"\t March \r\n": "March", "\xa0a b": "\xa0a b", " ": "", None: None},
    dates.month_number: {
        "March": 3,
        "dEcEmBeR": 12,
        "Mar": None,
        "Smarch": None,
        None: None,
    },
    dates.parse_year: {" 2020\t": 2020, "1900": 1900, "2199": 2199}
    | dict.fromkeys(["1899", "2200", "2O20", "02020", "+2020"]),
    dates.parse_day_first: {
        "01-03-2020": MARCH,
        "29-02-2000": datetime.date(2000, 2, 29),
    }
    | dict.fromkeys(
        [
            "29-02-1900",
            "1-3-2020",
            "01-13-2020",
            "01-03-2020 ",
            "01-03-2020\n",
            "01/03/2020",
            "01-03-2200",
        ]
    ),
    dates.parse_stored_date: {
        "2020-03-01": MARCH,
        "3/1/2020": MARCH,
        "03/01/2020": MARCH,
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing(spark, function, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        df = spark.createDataFrame(
            list(enumerate(CASES[function])), "at int, cell string"
        )
        assert values(
            df.withColumn("cell", function(col("cell"))), "cell", "at"
        ) == list(CASES[function].values())


@pytest.mark.parametrize("cell", ["13/1/2020", "2020-03", "soon"])
def test_malformed_stored_date_raises(spark, cell):
    with pytest.raises(Exception, match=f"Not a date .*{cell}"):
        spark.createDataFrame([(cell,)], "cell string").select(
            dates.parse_stored_date(col("cell"))
        ).collect()


def test_corrections_replace_exact_matches_only(spark):
    df = spark.createDataFrame(
        list(enumerate(["Marcrh", "Marcrh!", "marcrh", None])), "at int, cell string"
    )
    corrected_df = df.withColumn(
        "cell", text.apply_corrections(col("cell"), {"Marcrh": "March"})
    )
    assert values(corrected_df, "cell", "at") == ["March", "Marcrh!", "marcrh", None]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1.0, None, 3.0), (2, None, None, None)],
        "at int, a double, b double, c double",
    )
    assert values(
        df.withColumn("mean", numbers.row_mean(["a", "b", "c"])), "mean", "at"
    ) == [2.0, None]


def test_percent_change_is_null_for_zero_or_near_zero_base(spark):
    df = spark.createDataFrame(
        list(enumerate([2.0, 0.0, 1e-320, None])), "at int, earlier double"
    )
    changes_df = df.withColumn("change", numbers.percent_change(lit(3.0), df.earlier))
    assert values(changes_df, "change", "at") == [50.0, None, None, None]


def test_round_measures_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 0.0625), (2, 0.1875), (3, None)], "at int, value double"
    )
    assert values(round_measures(df), "value", "at") == [0.062, 0.188, None]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1.0, 2.0), (5.0, 2.0)], (math.sqrt(5), 2, 80, -0.25)),
        ([(0.1, 0.1)] * 3, (0, 0, 0, 1)),
        ([(0.0, 1.0), (0.0, -1.0)], (1, 1, 100 * 2**52, 0)),
        ([(2.0, 1.0)], (1, 1, 50, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "actual double, predicted double")
    assert tuple(
        df.agg(*error_metrics(df.actual, df.predicted)).first()
    ) == pytest.approx(expected)
