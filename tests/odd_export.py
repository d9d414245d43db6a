"""Generate a small synthetic ERP export covering the edge cases its schemas allow.

Timestamps fall on and around the boundaries used by the queries. Keys are skewed, with one record
and one voucher accounting for a third of the rows, and every nullable column contains some nulls.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from landfall.functions.times import EPOCH
from tests.support import MICROSECOND, day, land

_BOUNDARY_TIMES = [
    day(-3),
    day(32),
    day(46),
    day(61),
    datetime(2024, 3, 10, 2, 30),
    day(92),
    day(93),
]
_FEED_SCHEMA_TEMPLATE = """
    rec_id bigint, rec_version bigint, {}, {} timestamp_ntz, landed_at timestamp_ntz, file_id bigint
"""
_STOCK_MOVE_FIELDS = (
    "item_no string, quantity int, cost decimal(18,2), place struct<{}>, lot_no string"
)
_PLACE_FIELDS = "site: string, warehouse: string"
CONFIG_SCHEMA = """
    entity_name string, target_schema string, target_table string, refresh_frequency string,
    last_processed_timestamp timestamp_ntz, is_active boolean, incremental_load boolean,
    incremental_field string
"""

_JSON_LINES = [
    *("", " \r", "7", "[{}]", "{}", '{"id": 1', '{"id": 1}}', '{"id": 1}\r{"id": 2}'),
    '{"id": 1, "id": "x", "": 2, "NOTE": null, "a.b": {"k": 1, "k": 2}}',
    '{"id": 9223372036854775808, "amount": 1e2, "note": 5, "flag": true}',
    '{"amount": -0.005, "note": "\\u0000\\ud83d\\ude00", "modified_at": "2024-02-30 00:00:00"}',
    '{"lines": [null, 1, {"qty": "1", "item_no": "a"}], "supplier": []}',
    '{"id": 3, "lines": [{"qty": 2}], "supplier": {"code": "007"}}\r',
]
_CSV_RECORDS = [
    *("", "1", "x,1,,", " 3,,,", "4,1,2024-13-01 00:00:00,", ",,,,"),
    '"2",1e1,,"a,""b""\nc"',
]
_PATHS = [
    "loose",
    "/x",
    "empty/",
    "schemas/x",
    "Schemas/x",
    "a/_b/c",
    "a/.tmp",
    "A/x",
    "o'x/1",
]
_WATERMARK_TEXTS = [
    *(
        None,
        "",
        "soon",
        "2024-02-30",
        "2024-03-10T24:00:00",
        "2024-01-01T00:00:00.1234567",
    ),
    *(
        " 2024-03-08 ",
        "2024-03-10 02:30:00.5",
        "2024-01-01T00:00:00-00:30",
        "1969-12-31T23:59:59Z",
    ),
]


class EdgeCaseExport:
    """Writes a deterministic set of edge-case tables to a directory."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.chance = random.Random(6)

    def write(self) -> str:
        self._feeds()
        self._master_data()
        self._files()
        self._control_tables()
        return str(self.folder)

    def _table(self, name: str, schema: str, rows: list[tuple]) -> None:
        land(self.folder, schema, rows, f"{name}.parquet")

    def _any(self, *values):
        return self.chance.choice([None, *values, *values])

    def _text(self) -> str | None:
        return self._any("a", "A", " a ", "", "  ", "straße", "é\n😀")

    def _money(self) -> Decimal | None:
        return self._any(*map(Decimal, ("0", "-1.50", "1.50", "9999999999999999.99")))

    def _time(self) -> datetime:
        if self.chance.random() < 0.3:
            return (
                self.chance.choice(_BOUNDARY_TIMES)
                + self.chance.choice([-1, 0, 1]) * MICROSECOND
            )
        return day(self.chance.randrange(4, 380) / 4)

    def _versions(self, make_payload: Callable[[], tuple]) -> list[tuple]:
        rows_by_key = {}
        for _ in range(400):
            rec_id = self.chance.choice([0, *self.chance.choices(range(120), k=2)])
            version = self.chance.choice(
                [0, 1, 1, 2, 3, 5, self.chance.randrange(500_000)]
            )
            landed_at = self._time()
            lag = timedelta(hours=self.chance.choice([-2, -1, 0, 0, 1, 24, 168]))
            lagged_times = [landed_at - lag, landed_at - lag - MICROSECOND] * 6
            modified_at = self._any(*lagged_times, EPOCH, datetime(1900, 1, 1))
            row = (
                rec_id,
                version,
                *make_payload(),
                modified_at,
                landed_at,
                self.chance.randrange(60),
            )
            rows_by_key[rec_id, version, landed_at] = row
        return [
            *rows_by_key.values(),
            *self.chance.sample(list(rows_by_key.values()), 30),
        ]

    def _feeds(self) -> None:
        def make_voucher() -> str | None:
            return self._any("hot", "HOT", f"v{self.chance.randrange(30)}")

        def make_posting() -> tuple:
            return (
                *(self._text(), make_voucher(), self._any(*range(14))),
                self._any(date(1900, 1, 1), date(2024, 1, 31), date(2024, 2, 1)),
                *(self._text(), self._money(), self._any("", "-", "a--b-c", " -x")),
                self._any(self.chance.randrange(130)),
                *(self._text(), self._any(False, False, True)),
            )

        def make_journal_line() -> tuple:
            return (
                *(make_voucher(), self._any(*range(9)), self._any(*range(14))),
                *(
                    self._money(),
                    self._money(),
                    self._text(),
                    self._any(date(2024, 2, 29)),
                ),
                *(self._any(0, -1), self._text(), self._any(False, False, True)),
            )

        def make_stock_move() -> tuple:
            place = {"site": self._text(), "warehouse": None, "bin": self._text()}
            quantity = self._any(-1, 2**31 - 1)
            serials = self._any([], ["s", None])
            return self._text(), quantity, self._money(), self._any(place), "l", serials

        posting_fields = """company string, voucher string, account_id bigint, accounting_date date,
            posting_type string, amount decimal(18,2), dimensions string, corrects_id bigint,
            memo string, is_deleted boolean"""
        journal_line_fields = """voucher string, debtor_id bigint, account_id bigint, debit decimal(18,2),
            credit decimal(18,2), currency string, due_date date, status int, description string,
            is_deleted boolean"""
        self._table(
            "ledger_postings",
            _FEED_SCHEMA_TEMPLATE.format(posting_fields, "modified_at"),
            self._versions(make_posting),
        )
        self._table(
            "journal_lines",
            _FEED_SCHEMA_TEMPLATE.format(journal_line_fields, "modifieddatetime"),
            self._versions(make_journal_line),
        )

        moves = self._versions(make_stock_move)
        move_fields = (
            _STOCK_MOVE_FIELDS.format(f"{_PLACE_FIELDS}, bin: string")
            + ", serials array<string>"
        )
        moves_with_layout = [
            (*row, 1 + (row[-2] > day(41)) + (row[-2] > day(72))) for row in moves
        ]
        self._table(
            "stock_moves",
            _FEED_SCHEMA_TEMPLATE.format(move_fields, "modified_at") + ", layout int",
            moves_with_layout,
        )

        curated_moves = (
            self.chance.choices(moves, k=350) + self._versions(make_stock_move)[:40]
        )
        self._table(
            "curated_moves",
            f"rec_id bigint, rec_version bigint, {_STOCK_MOVE_FIELDS.format(_PLACE_FIELDS)},"
            " modified_at timestamp_ntz, processing_time timestamp_ntz",
            [
                (*row[:7], row[8], self._any(*_BOUNDARY_TIMES[:5]))
                for row in curated_moves
            ],
        )

    def _master_data(self) -> None:
        parent_ids = [None, 0, 1, 2, 4, 6, 7, 5, 7, 8, 99, 10]
        self._table(
            "ledger_accounts",
            "account_id bigint, parent_id bigint, account_type string,"
            " modified_at timestamp_ntz, landed_at timestamp_ntz",
            [
                (*edge, self._text(), self._any(day(2)), day(40))
                for edge in enumerate(parent_ids)
            ],
        )
        debtors = [
            (
                *(debtor_id, "name", self._any("g"), Decimal(1), False, None),
                self._any({"street": None, "city": self._any("c"), "postcode": None}),
                self._any([], [None, {"kind": "k", "detail": None}]),
                *(self._any(b"\0"), landed_at),
            )
            for landed_at in (
                day(5),
                day(32),
                day(32.5),
                day(61) - MICROSECOND,
                day(80),
            )
            for debtor_id in self.chance.sample(range(8), 6)
        ]
        self._table(
            "debtor_snapshots",
            """debtor_id bigint, name string, debtor_group string, credit_limit decimal(18,2),
            blocked boolean, opened_on date,
            address struct<street: string, city: string, postcode: string>,
            contacts array<struct<kind: string, detail: string>>, seal binary,
            landed_at timestamp_ntz""",
            debtors + debtors[::4],
        )

    def _files(self) -> None:
        paths = [
            *_PATHS,
            "stock_moves/1.parquet",
            "stock_moves/_2.parquet",
            "journal_lines/3.csv",
        ]
        self._table(
            "landing_files",
            "file_id bigint, path string, size_bytes bigint, checksum string,"
            " landed_at timestamp_ntz",
            [
                (
                    n,
                    self.chance.choice(paths),
                    n % 3 * 2**19,
                    self._any("x", "X"),
                    self._time(),
                )
                for n in range(200)
            ],
        )

        files = [
            (0, "statements", "csv", day(1), ""),
            (1, "statements", "csv", day(1), "only\n"),
        ]
        for file_id in range(2, 40, 2):
            landed_at = self._time()
            valid_line = json.dumps(
                {"id": file_id, "amount": 1.005, "modified_at": f"{landed_at}+01:00"}
            )
            json_content = "\n".join([*self.chance.sample(_JSON_LINES, 5), valid_line])
            entity = self.chance.choice(["purchase_orders", "it's"])
            files.append((file_id, entity, "json", landed_at, json_content))
            records = [
                *self.chance.sample(_CSV_RECORDS, 3),
                f'{file_id},.5,{landed_at},""',
            ]
            csv_content = "\r\n".join(
                ["\N{BYTE ORDER MARK}ID,amount,modified_at,note", *records]
            )
            files.append((file_id + 1, "statements", "csv", landed_at, csv_content))
        self._table(
            "text_files",
            "file_id bigint, entity string, file_format string, landed_at timestamp_ntz,"
            " content string",
            files,
        )

        schema_ddl = "Id bigint not null, note string, tags map<string, int>"
        schema_json = StructType.fromDDL(schema_ddl).json()
        schemas_by_entity = {
            "purchase_orders": schema_json,
            "statements": schema_json,
            "it's": schema_json[:-1],
        }
        self._table(
            "schema_files",
            "path string, content string",
            [
                (f"schemas/{entity}_schema.json", content)
                for entity, content in schemas_by_entity.items()
            ],
        )

    def _control_tables(self) -> None:
        config = [
            *[
                (
                    "ledger_postings",
                    "books",
                    "shared",
                    " Daily",
                    day(91),
                    True,
                    None,
                    None,
                )
            ]
            * 2,
            ("journal_lines", "books", "shared", None, None, True, True, "LANDED_AT"),
            ("stock_moves", "..", "a/b", "hourly", None, True, False, None),
            (
                "debtor_snapshots",
                "books",
                "debtors",
                "monthly",
                day(31),
                True,
                True,
                "name",
            ),
            ("ledger_accounts", "books", None, "daily", None, True, False, None),
            ("a", "books", "a", "daily", None, True, True, None),
            ("a", "books", "a", "daily", None, None, True, None),
            (None, None, None, None, None, None, None, None),
        ]
        self._table("entity_config", CONFIG_SCHEMA, config)
        self._table(
            "entity_watermarks",
            "entity string, last_watermark timestamp_ntz",
            [
                ("ledger_postings", day(61)),
                ("stock_moves", None),
                ("A", EPOCH),
                ("gone", day(1)),
            ],
        )
        self._table(
            "watermark_updates",
            "update_id bigint, entity string, watermark_text string, requested_at timestamp_ntz",
            [
                (n, self.chance.choice(["a", "A", "o'x"]), text, day(n % 4))
                for n, text in enumerate(_WATERMARK_TEXTS * 5)
            ],
        )
        self._table(
            "erasure_requests",
            "request_id bigint, rec_id bigint, requested_at timestamp_ntz",
            [
                (n, self._any(7, self.chance.randrange(130)), self._time())
                for n in range(60)
            ],
        )
