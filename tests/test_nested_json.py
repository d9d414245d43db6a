"""Decimals in nested JSON values are parsed without loss of precision."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from landfall.sources.json_lines import parse_json_records
from tests.support import make_df

# A double would round this number to ...456.80.
EXPONENT_LITERAL = "1.23456789012345678e15"
EXACT_DECIMAL = Decimal("1234567890123456.78")


@pytest.mark.parametrize(
    ("declared", "value", "expected"),
    [
        (
            "struct<net decimal(18,2), n int>",
            '{"net": @, "n": 2}',
            {"net": EXACT_DECIMAL, "n": 2},
        ),
        (
            "struct<n int, net decimal(18,2)>",
            '{"n": "2", "net": @}',
            {"n": 2, "net": EXACT_DECIMAL},
        ),
        (
            "array<decimal(18,2)>",
            '[1, null, @, "2.5"]',
            [1, None, EXACT_DECIMAL, Decimal("2.5")],
        ),
        ("map<string, decimal(18,2)>", '{"eur": @}', {"eur": EXACT_DECIMAL}),
        (
            "array<struct<net decimal(18,2)>>",
            '[null, {"net": @}]',
            [None, {"net": EXACT_DECIMAL}],
        ),
        ("array<decimal(18,2)>", "[1e-999999999, 2]", [0, 2]),
        ("array<decimal(18,2)>", "null", None),
    ],
)
def test_nested_decimals_preserve_precision(spark, declared, value, expected):
    lines_df = make_df(
        spark,
        "text string",
        [(f'{{"price": {value.replace("@", EXPONENT_LITERAL)}}}',)],
    )
    row = parse_json_records(lines_df, StructType.fromDDL(f"price {declared}")).first()
    assert (row.record.asDict(recursive=True), row.reasons) == ({"price": expected}, "")
