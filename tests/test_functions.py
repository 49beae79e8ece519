"""Edge case tests for column expressions."""

import unicodedata
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborfisc.functions import arithmetic, labels, periods, text
from tests.compare import table

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = table(spark, f"number int, value {data_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("number", column_fn("value")).collect())]


def assert_cases(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_age_band_bounds_are_inclusive(spark):
    cases = {
        None: None,
        -(2**31): None,
        0: None,
        1: "<18",
        17: "<18",
        18: "18-24",
        24: "18-24",
    }
    cases |= {
        25: "25-29",
        39: "30-39",
        40: "40-49",
        59: "50-59",
        60: "60+",
        120: "60+",
        121: None,
    }
    assert_cases(spark, labels.age_band, cases, "int")


def test_unassigned_divisions_map_to_next_sector(spark):
    cases = {
        "0161099": "Agropecuária",
        "161099": "Ind. transformação",
        "3400000": "Água e saneamento",
        "3511501": "Eletricidade e gás",
        "6700000": "Prof. e técnico",
        "8300000": "Saúde",
        "9900800": "Outros",
    }
    assert_cases(spark, labels.sector, cases)


def test_sector_handles_malformed_codes(spark):
    cases = {
        "-9": "Agropecuária",
        "+5": "Ind. extrativa",
        " 7": "Ind. extrativa",
        None: None,
    }
    cases |= {
        "7": "Ind. extrativa",
        "7.": "Desconhecido",
        "ab": "Desconhecido",
        "": None,
    }
    assert_cases(spark, labels.sector, cases)


def test_restores_leading_zero_only_for_six_digit_industry_codes(spark):
    cases = {
        "152309": "0152309",
        " 152309 ": "0152309",
        "0152309 ": "0152309 ",
        "1523-9": "1523-9",
    }
    assert_cases(spark, labels.restore_leading_zero, cases | {None: None})


def test_occupation_group_requires_exactly_six_digits(spark):
    cases = dict.fromkeys(["10105", "010105 ", "010105\n", None], "Desconhecido") | {
        "010105": "0"
    }
    assert_cases(spark, labels.occupation_group, cases)


def test_state_name_falls_back_to_code(spark):
    assert_cases(spark, labels.state_name, {41: "Paraná", 35: "35", None: None}, "int")


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "1.234,5",
        "..",
        "17d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "-",
        "",
        "1\n",
        None,
    ]
    cases = {"1,5": 1.5, " -2.25 ": -2.25, "1e3": 1000.0, ",5": 0.5} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, text.parse_number, cases)
    assert_cases(
        spark,
        partial(text.parse_number, decimal_comma=False),
        {"1,5": None, "1.5": 1.5},
    )


@fast_settings
@given(st.lists(st.text("aãÁçÇéõÜºß ﬁＳ\u0301\u00a0(日"), min_size=20))
def test_fold_accents_matches_unicode_normalization(spark, texts):
    normalized = [unicodedata.normalize("NFKD", value) for value in texts]
    expected = [
        "".join(char for char in value if char.isascii()).lower()
        for value in normalized
    ]
    assert evaluate(spark, text.fold_accents, texts) == expected


@fast_settings
@given(
    st.lists(
        st.lists(st.tuples(st.text('a ,"$\\é'), st.booleans()), min_size=1), min_size=20
    )
)
def test_csv_fields_round_trips_quoted_values(spark, records):
    def serialize_field(field: str, always_quote: bool) -> str:
        needs_quotes = always_quote or "," in field or '"' in field
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [
        ",".join(serialize_field(*field) for field in record) for record in records
    ]
    expected = [[field for field, _ in record] for record in records]
    assert evaluate(spark, text.csv_fields, lines) == expected


def test_expands_period_ranges_and_lists(spark):
    cases = {
        "202003-202102": [202003, 202004, 202101, 202102],
        "2020-2022": [2020, 2021, 2022],
        "2020-2020": [2020],
        None: [],
        "2024,202001,2024": [2024, 202001, 2024],
    }
    invalid = [
        "2022-2020",
        "202102-202101",
        "2020-202104",
        "202005",
        "0999",
        "2020, 2021",
        "",
    ]
    assert_cases(spark, periods.expand_periods, cases | dict.fromkeys(invalid, []))


def test_long_period_list_is_not_truncated(spark):
    assert evaluate(spark, periods.expand_periods, [",".join(["2020"] * 50000)]) == [
        [2020] * 50000
    ]


def test_period_labels(spark):
    assert_cases(
        spark,
        periods.quarter_label,
        {202001: "T1 2020", 202012: "T12 2020", 2020: None},
        "int",
    )
    assert_cases(
        spark,
        periods.season,
        {12: "Verão", 3: "Outono", 8: "Inverno", 9: "Primavera"},
        "int",
    )
    assert_cases(spark, periods.month_label, {2: "Fev", 12: "Dez", 13: None}, "int")
    assert_cases(spark, periods.month_name, {1: "January", 9: "September"}, "int")


def test_rounding_matches_numpy(spark):
    values = [0.125, 1.015, 8.345, -2.675] + [tie / 1000 for tie in range(5, 3000, 10)]
    rounded = evaluate(spark, arithmetic.round_half_even, values, "double")
    assert rounded == np.round(values, 2).tolist()


def test_division_by_zero_is_null(spark):
    assert_cases(
        spark,
        partial(arithmetic.percent, F.lit(1)),
        {4: 25.0, 0: None, None: None},
        "int",
    )


@pytest.mark.parametrize(
    "values, mean",
    [
        ([0.01, 0.02], 0.02),
        ([1.02, 1.03], 1.02),
        ([1 / 300, 1 / 300, 2.5 / 300], 0.0),
        ([None], None),
    ],
)
def test_rounded_mean_rounds_exact_ties_to_even(spark, values, mean):
    df = table(spark, "x double", [(value,) for value in values])
    assert df.agg(arithmetic.rounded_mean("x")).first()[0] == mean


def test_exact_mean_preserves_precision(spark):
    df = table(
        spark, "x decimal(18,2)", [(Decimal(1),), (Decimal(0),), (Decimal(0),), (None,)]
    )
    assert df.agg(arithmetic.exact_mean("x")).first()[0] == 1 / 3
