"""Small input tables of edge-case rows. All values, including the corrupted text, are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import encode_lzop

_DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
_STRINGS = [
    "",
    " ",
    "a",
    "a,b",
    "b,c",
    "\\N",
    "x\ny",
    "\U0001f600",
    "\uff5e",
    "e\u0301",
    "z" * 9001,
]
_FLOATS = [
    0.0,
    -0.0,
    1.0,
    1.00005,
    0.001,
    1e-4,
    1e7,
    3e10,
    2e23,
    math.nan,
    math.inf,
    -math.inf,
]
_ENTRY_VALUES = {
    "account_id": [1, 1, 1, 2, 2**63 - 1, -(2**63)],
    "branch": [
        "",
        "007",
        "7",
        "Hub",
        "hub",
        "e/w=2",
        "50%",
        "a+b",
        "it's",
        " ",
        "[x]*",
        "${a}",
    ],
    "channel": [-128, 0, 127],
    "terminal": [-32768, 1, 2, 3],
    "quantity": [-(2**31), 0, 5],
    "amount": [
        Decimal("0.00"),
        Decimal("-0.50"),
        Decimal("999999999999.99"),
        Decimal("7.00"),
    ],
    "fx_rate": _FLOATS,
    "risk": _FLOATS,
    "settled": [True, False],
    "value_date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ],
    "posted_at": [
        _DST_GAP_TIMESTAMP + timedelta(microseconds=offset)
        for offset in (0, 999, 1000, 120000)
    ],
    "payee": _STRINGS,
    "memo": _STRINGS,
    "book_year": [-1, 2023, 2024, 2025],
    "book_month": ["03", "3", "", "5%/="],
}
_DEVICE_VALUES = {
    "model_name": ["", "m"],
    "tags": [[], [None], ["a", "b"], ["b", "a"], ["a", None], [None, "a"]],
    "attrs": [[], [("k", None)], [("k", 1), ("K", 2)], [("K", 2), ("k", 1)]],
    "place": [{"site": None, "x": None, "y": None}, {"x": 1}, {"y": 1}],
    "checks": [
        [],
        [None],
        [{"checked_at": None}],
        [{"checked_at": _DST_GAP_TIMESTAMP, "passed": True}],
    ],
    "fingerprint": [b"", b"\xff\xfe", b"\xff\xfd"],
}

_INTEGERS = (
    ["0", "-0", "+6", "0042", "127", "-128"],
    ["12.5", "-3.9", " 4", "1e2", "5.", "9" * 20],
)
_NUMBERS = (
    [
        "1.5",
        "1.50",
        " 2.5 ",
        "4.",
        ".5",
        "2e23",
        "3E10f",
        "1e-4",
        "-0.0",
        "-NaN",
        "+Infinity",
    ],
    ["nan", "inf", "0x1p3", "1e", ".", "1.5\u2028"],
)
# Valid and invalid text values for each column type.
_FIELDS = {
    "tinyint": (_INTEGERS[0], ["128", "128.5", "\u0663"]),
    "smallint": _INTEGERS,
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "float": _NUMBERS,
    "double": _NUMBERS,
    "decimal": (
        ["7", "1.005", "-1.005", "-0.001", "99999999.994"],
        ["99999999.995", "1e2", ".5"],
    ),
    "boolean": (["true", "FALSE", "tRuE"], ["yes", "1", " true"]),
    "date": (
        ["0001-01-01", "1582-10-10", "2024-02-29"],
        ["2023-02-29", "0000-01-01", "2024-1-1"],
    ),
    "timestamp": (
        [
            "2023-03-12 02:30:00",
            "2024-01-31 12:00:00.120",
            "9999-12-31 23:59:59.999999",
        ],
        [
            "2024-01-31 24:00:00",
            "2024-01-31T12:00:00",
            "2024-01-31",
            "2024-01-31 12:00:00.",
        ],
    ),
    "array": (["a", "a\x02\x02\\N\x02a", "\x02", "a\x03b"], []),
    "map": (
        [
            "k\x031\x02k\x032",
            "\\N\x031",
            "b\x02a\x03+4",
            "\x035",
            "k\x031.5",
            "k\x031\x032",
        ],
        [],
    ),
}
_WORDS = [
    "a",
    '"q"',
    " ",
    "NULL",
    " n/a ",
    "\\n",
    "\\N ",
    "longer than five",
    "\U0001f600",
]
_WORDS += ["\u00c3\u00a9", "\ufffd", "\x7f", "\x00", "a\u0085", "y" * 5000]
_CLEAN_TABLES = ("fin.card_payments", "ops.stock_counts", "ops.meter_days")
_FILE_NAMES = ["a.lzo", "b.lzo", "c.lzo", "d e.lzo"]
_FILE_NAMES += ["f.LZO", "_g.lzo", ".lzo", "old/h.lzo", "i.txt"]
_FOLDERS = [
    "y=2024/m=01/",
    "y=2024/m=1/",
    "y=__HIVE_DEFAULT_PARTITION__/m=01/",
    "m=01/y=2024/",
]


def write(folder: Path, reference_dir: Path, with_rows: bool) -> None:
    """Write test tables that reuse the schemas and catalog in ``reference_dir``."""
    names = ("catalog_tables", "catalog_columns")
    tables = {
        name: pq.read_table(reference_dir / f"{name}.parquet").to_pylist()
        for name in names
    }
    rng = Random(7)
    synthetic_tables = (
        _generate_ledger_tables(rng)
        | _generate_device_tables(rng)
        | _generate_raw_text_tables(rng, *tables.values())
        | _generate_compressed_file_tables()
    )
    tables |= {
        name: rows if with_rows else [] for name, rows in synthetic_tables.items()
    }
    for name, rows in tables.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)


def _generate_row(rng: Random, values_by_column: dict[str, list]) -> dict:
    return {
        name: rng.choice([*choices, None]) for name, choices in values_by_column.items()
    }


def _corrupt_rows(
    rng: Random, rows: list[dict], values_by_column: dict[str, list]
) -> list[dict]:
    copy_rows = []
    for row in rows:
        name = rng.choice(list(values_by_column))
        altered = row | {name: _generate_row(rng, values_by_column)[name]}
        copy_rows += rng.choice(
            [[row]] * 4 + [[altered]] * 4 + [[], [row, row], [row, altered]]
        )
    return copy_rows


def _generate_ledger_tables(rng: Random) -> dict[str, list[dict]]:
    ids = [*range(-20, 180), *[7] * 100, 8, 8, 2**63 - 1, -(2**63), 2**40]
    entries = [
        {"entry_id": entry_id} | _generate_row(rng, _ENTRY_VALUES) for entry_id in ids
    ]
    entries += entries[:10]
    copy_rows = _corrupt_rows(rng, entries, _ENTRY_VALUES) + [
        {"entry_id": 999, "book_year": 1999}
    ]
    for index, (source_values, copy_values) in enumerate(
        [
            ({"payee": "a,b", "memo": "c"}, {"payee": "a", "memo": "b,c"}),
            ({"payee": "x"}, {"memo": "x"}),
            ({"payee": "x"}, {"payee": "x", "memo": ""}),
            ({"payee": "x"}, {"payee": "x"}),
        ]
    ):
        keys = {"entry_id": 500 + index, "book_year": 2000 + index, "book_month": "01"}
        entries.append(keys | source_values)
        copy_rows.append(keys | copy_values)

    changes = []
    for change_id in range(120):
        kind = rng.choice(["insert", "update", "delete"])
        change = {
            "change_id": change_id,
            "change_kind": kind,
            "changed_at": _DST_GAP_TIMESTAMP,
        }
        change["entry_id"] = rng.choice([7, rng.randrange(150, 220)])
        changes += [
            change | ({} if kind == "delete" else _generate_row(rng, _ENTRY_VALUES))
        ]
    changes += changes[::9]
    rng.shuffle(changes)
    return {
        "ledger_entries": entries,
        "ledger_copy": copy_rows,
        "ledger_changes": changes,
    }


def _generate_device_tables(rng: Random) -> dict[str, list[dict]]:
    devices = [
        {"device_id": device_id} | _generate_row(rng, _DEVICE_VALUES)
        for device_id in range(200)
    ]
    copy_rows = _corrupt_rows(rng, devices, _DEVICE_VALUES) + [
        {"device_id": -1},
        {"device_id": -1},
    ]
    return {"device_profiles": devices, "device_copy": copy_rows}


def _generate_line(rng: Random, table: dict, types: list[str]) -> str:
    is_clean = table["table_name"] in _CLEAN_TABLES
    fields = []
    for data_type in types:
        valid, invalid = _FIELDS.get(
            data_type.split("(")[0].split("<")[0], (_WORDS, [])
        )
        is_invalid = invalid and not is_clean and rng.random() < 0.15
        fields.append(rng.choice(invalid if is_invalid else [*valid, "", "\\N"]))
    trailing_fields = (
        [[]] * 6 + [["", "\\N"]] + ([] if is_clean else [["", "extra", "more"]])
    )
    fields = rng.choice([fields] * 6 + [fields[:2], []]) + rng.choice(trailing_fields)
    return table["field_delim"].join(fields)


def _generate_raw_text_tables(
    rng: Random, tables: list[dict], columns: list[dict]
) -> dict[str, list[dict]]:
    files, lines = [], []

    def add_file(table_name: str | None, file_name: str, file_lines: list[str]) -> None:
        written_at = datetime(2023, 12, 30) + timedelta(days=rng.randrange(3))
        delay = timedelta(hours=24, microseconds=rng.randrange(-1, 2))
        file_row = {
            "file_id": len(files) - 5,
            "table_name": table_name,
            "file_name": file_name,
        }
        files.append(
            file_row | {"written_at": written_at, "arrived_at": written_at + delay}
        )
        for line_no, text in enumerate(file_lines, start=1):
            lines.append(
                {"file_id": file_row["file_id"], "line_no": line_no, "line_text": text}
            )

    columns = sorted(columns, key=lambda column: column["col_position"])
    for table in tables:
        name = table["table_name"]
        table_columns = [column for column in columns if column["table_name"] == name]
        types = [
            column["data_type"]
            for column in table_columns
            if not column["is_partition"]
        ]
        for index, file_name in enumerate(
            _FILE_NAMES if name != "tmp.trial_load" else []
        ):
            folder = (
                _FOLDERS[index % len(_FOLDERS)]
                if len(types) < len(table_columns)
                else ""
            )
            file_lines = [
                _generate_line(rng, table, types)
                for _ in range([25, 0, 3, 1][index % 4])
            ]
            add_file(name, folder + file_name, file_lines)
            if index == 2:
                add_file(name, folder + "reordered.lzo", file_lines[::-1])
                add_file(name, folder + "longer.lzo", file_lines + file_lines[:1] * 2)
                add_file(name, folder + "blank.lzo", ["", ""])
                add_file(rng.choice([None, "no.such_table"]), "stray.lzo", file_lines)
    lines.append(
        {"file_id": 10**6, "line_no": 1, "line_text": "a line of no listed file"}
    )
    rng.shuffle(lines)
    return {"raw_files": files, "raw_lines": lines}


def _generate_compressed_file_tables() -> dict[str, list[dict]]:
    text = "1,\\N,a\r\n\r\n2,,\U0001f600\r3\r\r\n\n1,\\N,a\nlast"
    valid_lzop = encode_lzop(text, block_bytes=3)
    inbox = {
        "a b+%41.lzo": valid_lzop,
        "b.lzo": encode_lzop(""),
        "c.lzo": encode_lzop("\n"),
        "d.lzo": encode_lzop("x\r"),
    }
    inbox |= {
        "_e.lzo": valid_lzop,
        "k=v/f.lzo": valid_lzop,
        "g.LZO": valid_lzop,
        "a.lzo.index": bytes(8),
    }
    restored = {
        f"cut_{length}.lzo": valid_lzop[:length]
        for length in (0, 5, 9, 38, 49, 55, -4, -1)
    }
    restored |= {"plain.lzo": text.encode(), "whole.lzo": valid_lzop}
    # The only block declares 50 uncompressed bytes, but its 3-byte payload is not valid LZO data.
    restored["garbled.lzo"] = (
        valid_lzop[:38] + bytes.fromhex("00000032 00000003 ffffff") + bytes(4)
    )
    rows = [
        {"folder": folder, "file_name": name, "file_bytes": content}
        for folder, files in (("inbox", inbox), ("restored", restored))
        for name, content in files.items()
    ]
    external_lzop = encode_lzop(text, 5, flags=0x1, name=b"other")
    archive = [
        ("vault", "a.lzo", external_lzop),
        ("vault", "none.lzo", encode_lzop("")),
    ]
    archive += [("vault", "notes.txt", b"x"), ("tape", "a.lzo", external_lzop[:-7])]
    columns = ("archive_id", "folder", "file_name", "file_bytes")
    return {
        "packed_files": [
            row | {"packed_id": packed_id} for packed_id, row in enumerate(rows)
        ],
        "archive_files": [
            dict(zip(columns, (n, *row))) for n, row in enumerate(archive, start=-1)
        ],
    }
