"""Small synthetic tables of edge-case values, many of them deliberately malformed.

The data is skewed: one invoice has a third of the items, and one item a third of the changes.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.spreadsheets import FILE_SCHEMA, build_export_workbook
from tests.support import (
    CHANGE_LOG_SCHEMA,
    RAW_ITEM_SCHEMA,
    STATE_CELLS,
    EXPORT_COLUMN_NAMES,
    TIMESTAMP_TYPE,
    item,
)

NAN, INFINITY = float("nan"), float("inf")

SCHEMAS = {
    "objections": RAW_ITEM_SCHEMA,
    "objection_changes": CHANGE_LOG_SCHEMA,
    "objection_workbooks": FILE_SCHEMA,
    "objection_csv_lines": pa.schema(
        [*list(RAW_ITEM_SCHEMA)[:2], ("line", pa.string())]
    ),
    "objections_numeric": pa.schema(
        dict(zip(RAW_ITEM_SCHEMA.names, RAW_ITEM_SCHEMA.types))
        | dict.fromkeys(["fc_docn", "gl_docn", "gr_docn"], pa.int64())
        | dict.fromkeys(["vr_glosa", "fecha_rep"], pa.float64())
    ),
    "objections_legacy": pa.schema(
        {"source_file": pa.string(), "source_row": pa.int64(), "valor": pa.int64()}
        | dict.fromkeys(["serie", "tercero", "estado", "observacion"], pa.string())
        | dict.fromkeys(["nro_factura", "nro_paciente", "nro_cuenta"], pa.float64())
        | {
            "f_objecion": pa.date32(),
            "f_respuesta": pa.int32(),
            "f_radicado": TIMESTAMP_TYPE,
        }
    ),
    "public_holidays": pa.schema({"site": pa.string(), "holiday_date": pa.date32()}),
}

EDGE_CASE_NUMBERS = [
    None,
    "",
    "S/N",
    " 12 ",
    "+7",
    "-7",
    "0012",
    "1.2",
    "1,2",
    "12\t",
    "12\xa0",
    "9" * 20,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2204, 5, 1),
    datetime(1969, 12, 31, 23),
    datetime(2024, 9, 8, 0, 30),
]
DIRTY_VALUES = {
    "gl_fecha": EDGE_CASE_TIMESTAMPS,
    "fecha_gl": EDGE_CASE_TIMESTAMPS,
    "fc_serie": [None, "", "fe", "FE ", "FE1", "ＦE", "\U0001d405E"],
    "fc_docn": EDGE_CASE_NUMBERS,
    "gl_docn": EDGE_CASE_NUMBERS,
    "gr_docn": EDGE_CASE_NUMBERS,
    "nom_terce": [
        None,
        "",
        " Alfa ",
        'A "b"; c,\\',
        "=1+1",
        "a\r\nb\rc\n",
        "Ñandú",
        "é" * 20_000,
    ],
    "estatus1": [None, "", "ai", " c1\t", "XX", "aı"],
    "vr_glosa": [
        *[
            None,
            "",
            "NaN",
            "-2,5",
            "-0,4",
            "1.234",
            "1.234,56",
            "$ 1.234",
            " $-12\t",
            "1,5E+3",
        ],
        *[
            "0,0000005",
            "1e18",
            "25000000",
            "5000000",
            "123456789012,123456",
            ",5",
            "5.",
        ],
    ],
    "fecha_rep": [
        *[
            "",
            "  -   -",
            "  -   -   : :",
            "2024-3-5 1:2:3",
            "2024-03-05",
            "05/03/2024",
            " 45356 ",
        ],
        *[
            "2024-02-30 00:00:00",
            "2024-03-05T10:00",
            "2024-03-05 24:00:00",
            "0000-01-01 00:00:00",
        ],
        *[
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59",
            "2024-03-05 10:00:00\n",
            "31/02/2024",
        ],
    ],
}


def generate_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    items = [_item(rng, row) for row in range(2, 902)]
    items += [{**row, "source_row": row["source_row"] + 1000} for row in items[:40]]
    items += [{**items[0], "source_row": row} for row in range(2000, 2030)]
    return {
        "objections": items,
        "objection_changes": _generate_changes(rng, items),
        "objections_numeric": [_generate_numeric_item(rng, row) for row in range(120)],
        "objections_legacy": [_generate_legacy_item(rng, row) for row in range(120)],
        "objection_csv_lines": _generate_csv_lines(),
        "objection_workbooks": _generate_workbooks(),
        "public_holidays": [_generate_holiday(rng) for _ in range(600)],
    }


def write(data_dir, tables):
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _item(rng, row):
    invoice = 77 if rng.random() < 1 / 3 else rng.randrange(100, 260)
    has_mixed_states = invoice == 77 or invoice % 3 == 0
    state = rng.choice(list(STATE_CELLS)) if has_mixed_states else invoice % 4 + 1
    objected_at = datetime(2023, 1, 1) + timedelta(
        days=invoice * 3 + rng.choice([0, 0, 14, 29])
    )
    record = item(
        row,
        invoice,
        state,
        source_file=rng.choice(
            ["b/ñ 1.xlsx", "b/ñ 1.xlsx", "B/2.xlsx", "\U0001f4c4.xlsx"]
        ),
        gl_fecha=objected_at,
        gl_docn=str(10 + invoice % 2),
        nom_terce=["Alfa", "Beta", "Gama"][invoice % 3],
        vr_glosa=f"{int(rng.lognormvariate(11, 2))},{rng.randrange(100)}",
        estatus1=rng.choice(["AI", "C1", "C2", "C3", "CO"]),
    )
    if record["fecha_rep"]:
        record["fecha_rep"] = str(objected_at + timedelta(days=rng.randrange(-3, 200)))
    if state < 3:
        record["gr_docn"] = str(5000 + (invoice + rng.randrange(2)) // 4)
    for column, dirty_values in DIRTY_VALUES.items():
        if rng.random() < (0.12 if column in ("vr_glosa", "fecha_rep") else 0.04):
            record[column] = rng.choice(dirty_values)
    return record


def _generate_changes(rng, items):
    changes = []
    for change_id in rng.sample(range(10_000), 400):
        target = items[5] if rng.random() < 1 / 3 else rng.choice(items[:120])
        changed_at = datetime(2025, 1, 1) + timedelta(
            days=rng.randrange(0, 200, 15), minutes=rng.choice([0, 0, 30, 61, 75, 1439])
        )
        delay = timedelta(seconds=rng.choice([5, -1.5, 86_400, 86_400.5, 4_000_000]))
        deleted = rng.random() < 0.15
        changes.append(
            _item(rng, target["source_row"] + rng.choice([0, 0, 0, 0, 5000]))
            | (dict.fromkeys(EXPORT_COLUMN_NAMES) if deleted else {})
            | {
                "source_file": target["source_file"],
                "change_id": change_id,
                "deleted": deleted,
            }
            | {"changed_at": changed_at, "logged_at": changed_at + delay}
        )
    return changes + changes[:20] + changes[:1] * 20


def _generate_numeric_item(rng, row):
    return _item(rng, row) | {
        "fc_docn": rng.choice([None, 77, 101, 102, -5, 2**63 - 1]),
        "gl_docn": rng.choice([None, 10, 11]),
        "gr_docn": rng.choice([None, 0, -3, 5001]),
        "vr_glosa": rng.choice(
            [
                None,
                NAN,
                -INFINITY,
                1e21,
                1e18,
                0.1 + 0.2,
                1.0000005,
                -2.5e-6,
                2.82879384806159e17,
            ]
        ),
        "fecha_rep": rng.choice(
            [
                None,
                NAN,
                INFINITY,
                0,
                -1.5,
                45356.75,
                2e9,
                2958465.9,
                2958466,
                -693593,
                -693593.1,
            ]
        ),
    }


def _generate_legacy_item(rng, row):
    numbers = [None, NAN, 0.0, 77.0, 101.75, -3.9, 1e20, 2.0**63, 12345678.0]
    return {
        "source_file": "old.dbf",
        "source_row": row,
        "serie": rng.choice([None, "FE"]),
        "tercero": rng.choice([None, "Alfa"]),
        "estado": rng.choice([None, "AI", "CO", "co"]),
        "nro_factura": rng.choice(numbers),
        "nro_paciente": rng.choice([None, 11.0, 11.5]),
        "nro_cuenta": rng.choice(numbers),
        "valor": rng.choice([None, -5, 120, 10**18 - 1, 10**18]),
        "f_objecion": rng.choice([None, date(2023, 4, 5)]),
        "f_respuesta": rng.choice([None, 0, 45356, 2**31 - 1, -(2**31)]),
        "f_radicado": rng.choice(EDGE_CASE_TIMESTAMPS),
        "observacion": rng.choice([None, "nota"]),
    }


def _generate_holiday(rng):
    day = date(2023, 9, 1) + timedelta(days=rng.randrange(500))
    return {
        "site": rng.choice(["b", "b", "B", "elsewhere", None]),
        "holiday_date": rng.choice([day] * 9 + [None]),
    }


def _generate_csv_lines():
    header = ";".join(EXPORT_COLUMN_NAMES)
    row_template = "2024-01-10 09:00:00;FE;101;11;{};10,5;AI;;5001;2024-03-05 10:00:00"
    entities = [
        "Alfa",
        "",
        '""',
        '""""',
        '"a;b"',
        '"a""b"',
        'a"b',
        '"a',
        '"a"b',
        " x ",
        "a;b",
    ]
    body = [
        row_template.format(entity)
        for entity in [*entities, '"' + 'é""' * 10_000 + '"']
    ]
    quoted_header = ";".join(f'"{name}"' for name in EXPORT_COLUMN_NAMES)
    files = {
        "plain.csv": [
            header,
            *body,
            "",
            " ",
            ";" * 9,
            header,
            quoted_header,
            "﻿" + header,
        ],
        "marked.csv": ["﻿" + quoted_header, *body[:2], header],
        "reversed.csv": [
            ";".join(EXPORT_COLUMN_NAMES[::-1]),
            ";".join(body[0].split(";")[::-1]),
        ],
        "extra.csv": [f"nota;{header};fc_serie", f"x;{body[0]};other", body[0]],
        "upper.csv": [header.upper(), body[0], ""],
        "commas.csv": [header.replace(";", ","), body[0]],
        "broken.csv": [header + ';"', body[0]],
        "blank.csv": ["", header, body[0]],
        "alone.csv": [header],
    }
    return [
        {"source_file": name, "source_row": 3 + 2 * index, "line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_workbooks():
    content = build_export_workbook(
        [item(0, 101, 1, gl_docn="11"), item(0, 77, 2, gl_docn="11")]
    )
    files = {"x/uno.xlsx": content, "x/dos ñ.xlsx": content}
    files |= {"cut.xlsx": content[:99], "0.xlsx": b""}
    return [
        {
            "source_file": name,
            "modified_at": datetime(2022 + index, 1, 1),
            "content": content,
        }
        for index, (name, content) in enumerate(files.items())
    ]
