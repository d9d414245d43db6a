"""Tests for reading JSON Lines, CSV and schema files. All malformed input here is synthetic."""

import csv
import io
import json
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType, StructType

from landfall.sources import csv_files, json_lines, queries
from landfall.sources.schema_files import get_declared_fields, parse_schema_file
from landfall.storage.scratch import materialize
from tests import text_records as plain
from tests.support import (
    assert_rows,
    day,
    executed_plan,
    export_dir,
    make_df,
    land_text,
    run_sql,
)

RECORD_SCHEMA = "id bigint, amount decimal(18,2), note string"


def files(spark, *contents):
    rows = [("e", day(1), content) for content in contents]
    return make_df(
        spark, "entity string, landed_at timestamp_ntz, content string", rows
    )


def lines(spark, *texts):
    return json_lines.split_into_lines(files(spark, "\n".join(texts)))


@pytest.fixture(params=["table", "storage"])
def csv_records(request, spark, tmp_path):
    """Return a function that reads CSV records from a table, or from disk with a tiny buffer."""

    def read_from_storage(*contents):
        for index, content in enumerate(contents):
            land_text(tmp_path / f"{index}.csv", content)
        reader = csv_files.configure_record_reader(spark.read).option(
            "inputBufferSize", 7
        )
        scan_df = reader.csv(str(tmp_path)).selectExpr(
            "*", "'e' AS entity", "_metadata.file_path"
        )
        return csv_files.extract_scanned_records(
            scan_df, lambda df: materialize(df, "records")
        )

    if request.param == "storage":
        return read_from_storage
    return lambda *contents: csv_files.split_into_records(files(spark, *contents))


def test_json_line_must_be_single_object_matching_schema(spark):
    expected = {
        '{"id": 1, "amount": 1.005, "note": "x", "other": []}': "",
        ' {"id": null, "ID": "another key"}\r': "",
        "{}": "",
        '{"id": "bad", "id": 2}': "",
        '{"id": 1.0, "amount": "1", "note": 1}': "unfit_id,unfit_amount,unfit_note",
        '{"id": 9223372036854775808, "amount": 1e16}': "unfit_id,unfit_amount",
    }
    malformed = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},0]',
        "{'id': 1}",
    ]
    expected |= dict.fromkeys(
        [*malformed, '{"amount": NaN}', "[{}]", "null", "7"], "not_an_object"
    )
    records = json_lines.parse_json_records(
        lines(spark, *expected), StructType.fromDDL(RECORD_SCHEMA)
    )
    assert_rows(records.select("text", "reasons"), expected.items())
    assert tuple(records.filter("line_no = 1").first().record) == (
        1,
        Decimal("1.01"),
        "x",
    )


def test_amounts_preserve_precision_in_any_numeric_notation(spark):
    expected = {
        "1.23456789012345678e15": Decimal("1234567890123456.78"),
        "9.99999999999999999e15": Decimal("9999999999999999.99"),
        "9.999999999999999995E+15": None,
        f"0.004{'9' * 45}": Decimal(0),
        "-1005e-3": Decimal("-1.01"),
        "1e-999999999": Decimal(0),
        "1e300": None,
    }
    texts = [
        f'{{"amount": "first", "note": "{text}", "amount": {text}}}'
        for text in expected
    ]
    records = json_lines.parse_json_records(
        lines(spark, *texts), StructType.fromDDL(RECORD_SCHEMA)
    )
    assert_rows(records.select("record.note", "record.amount"), expected.items())


def test_json_line_is_parsed_once_regardless_of_filters(spark):
    records = json_lines.parse_json_records(
        lines(spark, "{}"), StructType.fromDDL(RECORD_SCHEMA)
    )
    valid_df = records.filter("reasons = ''").select("record.*").filter("id > 0")
    assert executed_plan(valid_df).count("parseJson") == 1


def test_rescue_preserves_schema_mismatches_and_corrupt_lines(spark):
    texts = [
        '{"id": "#1", "é": null, "Z": {"a": 1}, "note": null}',
        " \r",
        '{"id": 2}',
        '{"id"',
    ]
    parsed_df = json_lines.parse_with_rescue(
        lines(spark, *texts), StructType.fromDDL(RECORD_SCHEMA)
    )
    assert_rows(
        parsed_df.select(
            "line_no",
            "id",
            "rescued_keys",
            "rescued_data",
            "is_corrupt",
            "corrupt_text",
        ),
        [
            (
                1,
                None,
                ["Z", "id", "é"],
                '{"Z":{"a":1},"id":"#1","é":null}',
                False,
                None,
            ),
            (3, 2, [], None, False, None),
            (4, None, None, None, True, '{"id"'),
        ],
    )


def test_explode_json_array_keeps_rows_for_null_and_invalid_elements(spark):
    texts = [
        '{"id": "x", "l": [{"q": 1, "s": 2}, null, 5, {"q": 1.5, "s": "b"}]}',
        '{"id": 1, "l": "[1]"}',
        '{"id": 2, "l": []}',
        '{"id": 3, "l": [{"Q": 1}]}',
    ]
    element_fields = {"q": ("$.q", LongType()), "s": ("$.s", StringType())}
    exploded_df = json_lines.explode_json_array(
        lines(spark, *texts), "$.l", {"id": ("$.id", LongType())}, element_fields
    )
    assert_rows(
        exploded_df.drop("entity", "landed_at"),
        [
            (1, 1, None, 1, None),
            (1, 2, None, None, None),
            (1, 3, None, None, None),
            (1, 4, None, None, "b"),
            (4, 1, 3, None, None),
        ],
    )


def test_each_csv_file_is_parsed_with_its_own_header(csv_records):
    contents = [
        '\N{BYTE ORDER MARK}\r\n"NOTE",Id,id\r\n"a,""b""\r\n\r\nc",1,x\r\n\r\n"",2,\r\n',
        "id,amount\n 3,1\n4\n5,1,\n6,-0.005",
        "id\n",
        "",
    ]
    records = csv_files.parse_csv_records(
        csv_records(*contents), StructType.fromDDL(RECORD_SCHEMA)
    )
    assert_rows(
        records.filter("reasons = ''").select("record.*"),
        [(1, None, 'a,"b"\r\n\r\nc'), (2, None, None), (6, Decimal("-0.01"), None)],
    )
    assert_rows(
        records.filter("reasons <> ''").select("text", "reasons"),
        [(" 3,1", "unfit_id"), ("4", "field_count"), ("5,1,", "field_count")],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_arbitrary_text_round_trips_through_csv(csv_records, quoting):
    rng = random.Random(1)

    def generate_text(length):
        return "".join(rng.choices('a ,"\n\r\\é😀', k=length)) or None

    rows = [
        (generate_text(rng.randrange(6)), generate_text(rng.randrange(6)))
        for _ in range(500)
    ]
    rows.append((generate_text(300_000), "end"))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b"), *rows])
    schema = StructType.fromDDL("a string, b string")
    records = csv_files.parse_csv_records(csv_records(buffer.getvalue()), schema)
    assert_rows(records.select("record.*"), rows)


def test_stray_or_unclosed_quote_does_not_corrupt_other_records(csv_records):
    content = 'a,b\n1,5" disk\n2,"x\n",3,"\ny"\n"two\nlines",4\n5,"cut off\n6,end\n'
    records = csv_files.parse_csv_records(
        csv_records(content), StructType.fromDDL("a string")
    )
    expected = ['1,5" disk', '2,"x\n",3,"\ny"', '"two\nlines",4', '5,"cut off', "6,end"]
    assert_rows(records.select("text"), [(text,) for text in expected])


def test_single_column_csv_preserves_quoted_and_empty_values(csv_records):
    content = 'a\r\nplain\r\n\r\n""\r\n"x,""y""\nz"\r\n5" disk\n"""q"\n #\n#'
    records = csv_files.parse_csv_records(
        csv_records(content), StructType.fromDDL("a string")
    )
    expected = ["plain", None, 'x,"y"\nz', '5" disk', '"q', " #", "#"]
    assert_rows(
        records.select("record.a", "reasons"), [(value, "") for value in expected]
    )


def test_single_incompatible_value_widens_inferred_type(csv_records):
    content = "n,x,d,t,mixed,none\n1,1,2024-01-01,2024-01-01 10:00:00,2024-01-01,\n"
    incompatible_content = "MIXED,x\n2024-01-01 10:00:00,99999999999999999999\nshort\n"
    assert_rows(
        csv_files.infer_csv_fields(
            csv_records(content, incompatible_content, "n\n")
        ).drop("entity"),
        [
            ("n", "long", 2, 1),
            ("x", "double", 2, 2),
            ("d", "date", 1, 1),
            ("t", "timestamp", 1, 1),
            ("mixed", "string", 2, 2),
            ("none", "string", 1, 0),
        ],
    )


def test_field_report_and_loader_accept_same_schema_files(spark):
    field = {"name": "a", "type": "long", "nullable": True, "metadata": {}}
    valid_json = json.dumps({"type": "struct", "fields": [field]}, indent=1)
    contents = {
        "valid": valid_json,
        "trailing": valid_json + "}",
        "cut_off": valid_json[:-1],
        "empty": "",
        "list": "[]",
        "ddl": "a BIGINT",
        "no_fields": json.dumps({"type": "struct", "fields": []}),
        "nameless": json.dumps({"type": "struct", "fields": [field, {"type": "long"}]}),
        "other_type": json.dumps({"type": "record", "fields": [field]}),
    }

    def build_nested_type(element_type):
        array_type = {
            "type": "array",
            "elementType": element_type,
            "containsNull": True,
        }
        struct_type = {"type": "struct", "fields": [field | {"type": array_type}]}
        return {
            "type": "map",
            "keyType": "string",
            "valueType": struct_type,
            "valueContainsNull": False,
        }

    types = {
        "valid_decimal": "decimal(18, 2)",
        "valid_nested": build_nested_type("varchar(3)"),
        "sql_name": "bigint",
        "upper_case": "LONG",
        "nested_sql_name": build_nested_type("int"),
        "nested_null": build_nested_type(None),
        "bare_container": "array",
        "no_flag": {"type": "array", "elementType": "long"},
        "python_class": {"type": "udt", "pyClass": "os.system"},
    }
    for name, data_type in types.items():
        typed_field = field | {"type": data_type, "metadata": {"type": "anything"}}
        contents[name] = json.dumps({"type": "struct", "fields": [typed_field]})
    rows = [
        (f"schemas/{name}_schema.json", content) for name, content in contents.items()
    ]
    report = get_declared_fields(make_df(spark, "path string, content string", rows))
    valid_names = [name for name in contents if name.startswith("valid")]
    expected = [
        (name, "declared" if name in valid_names else "inferred") for name in contents
    ]
    assert_rows(report.select("entity", "schema_source"), expected)
    assert [
        name for name in contents if parse_schema_file(name, contents[name])
    ] == valid_names


@pytest.mark.parametrize(
    ("file_format", "scan"), [("json", queries.scan_json), ("csv", queries.scan_csv)]
)
def test_scans_match_stdlib_reference(spark, data_dir, file_format, scan):
    expected = [
        (file["entity"], file["file_id"], record)
        for file in plain.text_files(data_dir, file_format)
        for record in plain.parse_records(file)
    ]
    valid_record_expr = (
        f"if(reasons = '', struct({', '.join(plain.FIELDS)}), NULL) AS record"
    )
    assert_rows(
        scan(spark, data_dir).selectExpr("entity", "file_id", valid_record_expr),
        expected,
    )


def iter_export_json_objects(data_dir):
    for file in plain.text_files(data_dir, "json"):
        for line_no, values in plain.iter_json_objects(file["content"]):
            if values is not None:
                yield file, line_no, values


def test_json_schema_inference_matches_stdlib_reference(spark, data_dir):
    occurrences_by_field = defaultdict(list)
    for file, _, values in iter_export_json_objects(data_dir):
        for name, value in values.items():
            occurrences_by_field[file["entity"], name].append(
                (file["landed_at"], value)
            )
    type_checks = {
        "long": lambda value: plain.as_long(value) is not None,
        "double": lambda value: type(value) in (int, Decimal),
        "boolean": lambda value: type(value) is bool,
        "struct": lambda value: type(value) is dict,
        "array": lambda value: type(value) is list,
    }
    expected = []
    for key, occurrences in occurrences_by_field.items():
        non_null = [value for _, value in occurrences if value is not None]
        inferred_type = next(
            (
                dtype
                for dtype in type_checks
                if non_null and all(map(type_checks[dtype], non_null))
            ),
            "string",
        )
        expected.append(
            (
                *key,
                inferred_type,
                len(occurrences),
                len(occurrences) - len(non_null),
                min(t for t, _ in occurrences),
            )
        )
    assert_rows(queries.infer_json_schema(spark, data_dir), expected)


def test_csv_schema_inference_matches_stdlib_reference(spark, data_dir):
    values_by_field = defaultdict(list)
    for file in plain.text_files(data_dir, "csv"):
        header, *records = plain.csv_records(file["content"]) or [[]]
        well_formed = [record for record in records if len(record) == len(header)]
        for index, name in enumerate(header):
            values_by_field[file["entity"], name.lower()].append(
                [r[index] for r in well_formed if r[index]]
            )
    type_checks = {
        "long": lambda text: plain.as_long(plain.try_parse_number(text)) is not None,
        "double": lambda text: plain.try_parse_number(text) is not text,
        "boolean": lambda text: text.lower() in ("true", "false"),
        "date": lambda text: plain.as_time(f"{text} 00:00:00"),
        "timestamp": plain.as_time,
    }
    expected = []
    for key, values_per_file in values_by_field.items():
        non_empty = [text for texts in values_per_file for text in texts]
        inferred_type = next(
            (
                dtype
                for dtype in type_checks
                if non_empty and all(map(type_checks[dtype], non_empty))
            ),
            "string",
        )
        expected.append((*key, inferred_type, len(values_per_file), len(non_empty)))
    assert_rows(queries.infer_csv_schema(spark, data_dir), expected)


def test_schema_drift_report_matches_stdlib_reference(spark, data_dir):
    fields_by_entity = defaultdict(lambda: defaultdict(list))
    for file, _, values in iter_export_json_objects(data_dir):
        for name in {name.lower() for name in values}:
            fields_by_entity[file["entity"]][name].append(file["landed_at"])
    schema_files = pq.read_table(f"{data_dir}/schema_files.parquet").to_pydict()
    contents = dict(zip(schema_files["path"], schema_files["content"]))
    expected = []
    for entity, observed_fields in fields_by_entity.items():
        if schema := parse_schema_file(
            entity, contents.get(f"schemas/{entity}_schema.json", "")
        ):
            declared_fields = {name.lower() for name in schema.names}
            for name in declared_fields - observed_fields.keys():
                expected.append((entity, name, "never_seen", 0, None, None))
            for name, timestamps in observed_fields.items():
                finding = "matched" if name in declared_fields else "undeclared"
                expected.append(
                    (
                        entity,
                        name,
                        finding,
                        len(timestamps),
                        min(timestamps),
                        max(timestamps),
                    )
                )
    assert_rows(queries.schema_drift_report(spark, data_dir), expected)


def test_scan_drops_and_adds_columns_to_match_declared_schema(spark):
    data_dir = export_dir("sf0.01")
    expected_sql = """
        SELECT rec_id, rec_version, voucher, debit, credit, status, NULL AS never_delivered,
            NULL AS not_declared, modifieddatetime
        FROM journal_lines
    """
    assert_rows(queries.scan_declared(spark, data_dir), run_sql(expected_sql, data_dir))


def test_scan_falls_back_to_stored_columns_without_schema_file(spark, odd_export):
    expected_sql = """
        SELECT rec_id, rec_version, voucher, debit, credit, status, NULL AS never_delivered,
            description, modifieddatetime
        FROM journal_lines
    """
    assert_rows(
        queries.scan_declared(spark, odd_export), run_sql(expected_sql, odd_export)
    )
