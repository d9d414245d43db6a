"""Tests for timestamp arithmetic, strict casting and schema evolution."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from landfall.functions.schemas import IncompatibleSchemaError, conform_to_schema, widen
from landfall.functions.times import (
    at,
    from_micros,
    parse_watermark_text,
    seconds_between,
    to_epoch_micros,
)
from landfall.functions.values import try_cast_text
from tests.support import MICROSECOND, assert_rows, make_df

# This time does not exist in the session time zone: it falls in the DST spring-forward gap.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 123456)


def test_parses_only_supported_watermark_formats(spark):
    expected = {
        "2024-03-10": datetime(2024, 3, 10),
        " 2024-03-10 02:30:00.123456 ": DST_GAP_TIME,
        "2024-03-10T02:30:00.123456Z": DST_GAP_TIME,
        "2024-03-10T08:00:00.123456+05:30": DST_GAP_TIME,
        "2024-03-10T02:00:00.123456-00:30": DST_GAP_TIME,
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "1900-01-01T00:00:00Z": datetime(1900, 1, 1),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "now",
            "epoch",
            "12:30",
            "+05:30",
            "2024",
            "2024-3-1",
            "2023-02-29",
        ),
        *("0000-01-01", "2024-03-10Z", "2024-03-10T", "2024-03-10\n", "\t2024-03-10"),
        *("2024-03-10T24:00:00", "2024-03-10T10:00", "2024-03-10T10:00:60"),
        *(
            "2024-03-10T10:00:00.1234567",
            "2024-03-10T10:00:00+0530",
            "2024-03-10T10:00:00 UTC",
        ),
    ]
    expected |= dict.fromkeys(invalid_inputs)
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert_rows(df.select("text", parse_watermark_text(col("text"))), expected.items())


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=40,
    )
)
def test_timestamps_round_trip_through_text_and_epoch_micros(spark, instants):
    rows = []
    for utc, offset_minutes in instants:
        offset = timedelta(minutes=offset_minutes)
        rows.append((utc, (utc + offset).replace(tzinfo=timezone(offset)).isoformat()))
    parsed_df = make_df(spark, "utc timestamp_ntz, text string", rows).select(
        parse_watermark_text(col("text")).alias("from_text"),
        from_micros(to_epoch_micros(col("utc"))).alias("from_micros"),
    )
    assert_rows(parsed_df, [(utc, utc) for utc, _ in rows])


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = at(DST_GAP_TIME)
    end = at(DST_GAP_TIME + timedelta(hours=1) + MICROSECOND)
    row = (
        spark.range(1)
        .select(seconds_between(start, end), seconds_between(end, start))
        .first()
    )
    assert tuple(row) == (3600, -3601)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7},
            [" 7", "7\n", "7.0", "1e3", "9223372036854775808"],
        ),
        (
            "decimal(5,2)",
            {"1.005": Decimal("1.01"), "-1e2": -100},
            ["999.995", "NaN", "."],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.123456789": DST_GAP_TIME},
            ["2024-03-10"],
        ),
    ],
)
def test_try_cast_text_casts_strictly(spark, data_type, fitting, unfit):
    expected = fitting | dict.fromkeys([*unfit, "", None])
    df = make_df(spark, "text string", [(text,) for text in expected])
    cast_col = try_cast_text(col("text"), DataType.fromDDL(data_type))
    assert_rows(df.select("text", cast_col.alias("value")), expected.items())


@pytest.mark.usefixtures("spark")
def test_widen_adds_fields_and_preserves_stored_name_case():
    stored_schema = StructType.fromDDL(
        "Id int, n bigint, parts array<struct<a: smallint>>, gone date"
    )
    incoming_schema = StructType.fromDDL(
        "new binary, id bigint, n int, parts array<struct<b: date, A: int>>"
    )
    expected = "Id bigint, n bigint, parts array<struct<a: int, b: date>>, gone date, new binary"
    assert widen(stored_schema, incoming_schema) == StructType.fromDDL(expected)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("stored", "delivered", "column"),
    [
        ("a int", "a string", "a"),
        ("a bigint", "a double", "a"),
        ("a timestamp_ntz", "a timestamp", "a"),
        ("a struct<b: decimal(9,2)>", "a struct<b: decimal(9,3)>", "a.b"),
        ("a map<string, int>", "a map<string, date>", "a"),
        ("a array<int>", "a int", "a"),
    ],
)
def test_widen_rejects_incompatible_type_changes(stored, delivered, column):
    with pytest.raises(IncompatibleSchemaError) as exc_info:
        widen(StructType.fromDDL(stored), StructType.fromDDL(delivered))
    assert exc_info.value.column == column


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    df = make_df(
        spark,
        "`A.b` int, extra int, s struct<y: int, x: int>, l array<struct<p: int, q: int>>",
        [(1, 0, {"y": 2, "x": 3}, [{"p": 4, "q": 5}, None]), (None, 0, None, None)],
    )
    target_ddl = (
        "`a.B` bigint, s struct<x: int, z: int>, l array<struct<q: int>>, added string"
    )
    assert_rows(
        conform_to_schema(df, StructType.fromDDL(target_ddl)),
        [(1, (3, None), [(5,), None], None), (None, None, None, None)],
    )
