"""Standard-library reference parsers for JSON Lines and CSV, used to verify the Spark readers."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = ("id", "amount", "modified_at", "note")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", re.ASCII
)


def text_files(data_dir: str, file_format: str) -> list[dict]:
    files = pq.read_table(f"{data_dir}/text_files.parquet").to_pylist()
    return [file for file in files if file["file_format"] == file_format]


def iter_json_objects(content: str) -> Iterator[tuple[int, dict | None]]:
    """Yield each non-blank line's number and parsed object (``None`` if not a JSON object)."""
    for line_no, line in enumerate(content.split("\n"), start=1):
        if line.strip():
            try:
                value = json.loads(line, parse_float=Decimal, parse_constant=int)
            except ValueError:
                value = None
            yield line_no, value if isinstance(value, dict) else None


def csv_records(content: str) -> list[list[str]]:
    reader = csv.reader(
        io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [record for record in reader if record]


def as_long(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_string(value) -> str | None:
    return value if isinstance(value, str) else None


def as_amount(value) -> Decimal | None:
    if type(value) not in (int, Decimal) or abs(value) >= Decimal(
        "9999999999999999.995"
    ):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def as_time(value) -> datetime | None:
    if not isinstance(value, str) or not _TIMESTAMP_PATTERN.fullmatch(value):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def try_parse_number(text: str | None) -> int | Decimal | str | None:
    """Parse a CSV field as a number, or return it unchanged if it is not numeric."""
    if text and re.fullmatch(r"[+-]?[0-9]+", text):
        return int(text)
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return Decimal(text)
    return text


def typed(values: dict | None) -> tuple | None:
    """Return the four common fields as a typed tuple, or ``None`` if the record is invalid."""
    if values is None:
        return None
    raw_values = [values.get(name) for name in FIELDS]
    converters = (as_long, as_amount, as_time, as_string)
    record = tuple(convert(value) for convert, value in zip(converters, raw_values))
    return record if raw_values.count(None) == record.count(None) else None


def parse_records(file: dict) -> list[tuple | None]:
    """Parse a JSON Lines or CSV file into typed tuples, with ``None`` for each invalid record."""
    if file["file_format"] == "json":
        return [typed(values) for _, values in iter_json_objects(file["content"])]
    header, *records = csv_records(file["content"]) or [[]]
    results = []
    for record in records:
        values = {
            name.lower(): text or None
            for name, text in reversed(list(zip(header, record)))
        }
        numeric_values = {
            name: try_parse_number(values.get(name)) for name in ("id", "amount")
        }
        results.append(
            typed(values | numeric_values) if len(record) == len(header) else None
        )
    return results
