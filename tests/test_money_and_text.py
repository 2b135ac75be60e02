from decimal import Decimal

from pyspark.sql.functions import col

from spendlens.functions.money import (
    format_fixed_point,
    parse_amount,
    percentage,
    sum_non_null,
)
from spendlens.functions.text import column_key, header_key, trim_white_space
from tests.helpers import collect_column, evaluate_expression, frame

VALID_AMOUNTS = {
    "£1,000.00": "1000",
    "$12.50": "12.50",
    "12.345": "12.35",
    "12.3449": "12.34",
    "(£250.00)": "-250",
    " -£250.00": "-250",
    "-£412.08\n(refund of a cost from 2016-17)": "-412.08",
    "(see note 3)": "-3",
    "\N{EM SPACE}(\n9 )\N{NO-BREAK SPACE}": "-9",
    "£-5.00": "5",
    "(£5) note": "5",
    "\N{MINUS SIGN}5": "5",
    ".5": "5",
    ",.5": "0.5",
    "1e3": "1",
    "see 2019-20": "2019",
    "0" * 60 + "3": "3",
    "999999999999999.994": "999999999999999.99",
}
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "n/a",
    "Uncapped",
    "-",
    "a, £5",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    "999999999999999.995",
]


def test_parses_amounts_to_two_decimal_places(spark):
    assert evaluate_expression(spark, parse_amount(col("x")), VALID_AMOUNTS) == [
        Decimal(amount) for amount in VALID_AMOUNTS.values()
    ]


def test_invalid_amounts_parse_to_null(spark):
    assert evaluate_expression(spark, parse_amount(col("x")), INVALID_AMOUNTS) == [
        None
    ] * len(INVALID_AMOUNTS)


def test_sum_is_null_only_when_all_inputs_are_null(spark):
    df = frame(
        spark,
        "row_id int, a decimal(12,2), b decimal(12,2)",
        [(1, None, None), (2, None, 5), (3, 5, -5)],
    )
    assert collect_column(df.withColumn("sum", sum_non_null(["a", "b"])), "sum") == [
        None,
        5,
        0,
    ]
    assert collect_column(df.withColumn("sum", sum_non_null([])), "sum") == [None] * 3


def test_percentage_requires_positive_denominator(spark):
    rows = [(1, 50, 200), (2, 50, 0), (3, 50, -1), (4, -10, 100), (5, None, 1)]
    df = frame(spark, "row_id int, a int, b int", rows)
    assert collect_column(df.withColumn("pct", percentage("a", "b")), "pct") == [
        25,
        None,
        None,
        -10,
        None,
    ]


def test_fixed_point_formatting_matches_python(spark):
    numbers = [step / 200 for step in range(-200, 20_000)] + [1234567.25, -0.04]
    numbers += [(-1.7) ** power for power in range(40, 100)] + [
        7e14 + eighths / 8 for eighths in range(8)
    ]
    assert evaluate_expression(
        spark, format_fixed_point("x", 1), numbers, "double"
    ) == [f"{number:.1f}" for number in numbers]
    assert evaluate_expression(
        spark, format_fixed_point("x", 2), numbers, "double"
    ) == [f"{number:.2f}" for number in numbers]


def test_trims_unicode_whitespace_and_preserves_inner_spaces(spark):
    texts = ["\t a  b\r\n", "\N{NO-BREAK SPACE}c\N{IDEOGRAPHIC SPACE}", " \n", None]
    assert evaluate_expression(spark, trim_white_space("x"), texts) == [
        "a  b",
        "c",
        "",
        None,
    ]


def test_header_normalization_matches_between_spark_and_python(spark):
    cases = {
        "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}MP's name": "mp_s_name",
        "  Wind-up  SPEND ": "wind_up_spend",
        "Reason for budget set.1": "reason_for_budget_set_1",
        "Start\N{BYTE ORDER MARK}up (£)": "startup",
        "\N{KELVIN SIGN}ey \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}d": "key_i_d",
        "***": "",
    }
    assert (
        evaluate_expression(spark, header_key(col("x")), cases)
        == list(map(column_key, cases))
        == list(cases.values())
    )
