"""The smallest test tables, extended with edge-case rows. All added rows are synthetic and intentionally malformed."""

from __future__ import annotations

from datetime import datetime
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowgauge.presets.deals import DEAL_FIELDS, TEXT_FIELDS
from tests.rows import HEADER, NEW_YEAR, deal, export, record, update

FIRST_ID = 10**15

_DEAL_OVERRIDES = [
    dict.fromkeys(DEAL_FIELDS),
    dict.fromkeys(DEAL_FIELDS),
    *(
        dict.fromkeys(TEXT_FIELDS, blank)
        for blank in ["", " ", "\t", "\xa0\N{IDEOGRAPHIC SPACE}"]
    ),
    *(
        dict.fromkeys(TEXT_FIELDS, text)
        for text in ["N/A", " N/A ", '"', ",", "\\", "a\nb"]
    ),
    *(
        {"company_name": name}
        for name in [
            "Acme",
            " ACME\n",
            "acme",
            "Acne",
            "Acnes",
            "Agnes",
            "A",
            "Ab",
            "Zz",
        ]
    ),
    *(
        {"company_name": name}
        for name in ["Éclair Co", "E\N{COMBINING ACUTE ACCENT}clair Co"]
    ),
    *(
        {"company_name": name}
        for name in ["ГРУППА 👍", "группа 👎", "o'vel b2b-labs", "教育a"]
    ),
    *(
        {"company_name": name, "date_sourced": None, "deal_id": None}
        for name in [None, "", "Undated", "UNDATED"]
    ),
    *(
        {"date_sourced": day}
        for day in [
            "2024-3-1",
            " 2024-03-01",
            "2024-03-01\n",
            "2024-02-30",
            "2024",
            "0001-01-01",
        ]
    ),
    *(
        {"date_sourced": day}
        for day in [
            "9999-12-31",
            "20240301",
            "2024-03-01T00:00",
            "２０２４-03-01",
            "0000-01-01",
        ]
    ),
    *(
        {"company_name": f"Stage {day}", "stage_date": day}
        for day in ["2026-04-09", "2026-04-10", "2023-01-01"]
    ),
    {
        "company_name": "Both faults",
        "date_reviewed": "2024-02-29",
        "stage_date": "2026-4-10",
    },
    *(
        {"company_name": industry, "industry": industry}
        for industry in ["HC", " Healthcare ", "bio-tech", "Heathcare", "hd"]
    ),
    {"company_name": "Misfiled", "industry": "edu", "focus_area": "BH"},
    *(
        {"company_name": f"Mail {email!r}", "contact_email": email}
        for email in [
            "a at b.example",
            "a b@c.example",
            "a@@c.ex",
            "a@b.ex\n",
            "a@b.ex\n\n",
            "@.ex",
            "@@..x",
            "a@b.c",
        ]
    ),
    *(
        {
            "company_name": f"Amounts {revenue} {ebitda}",
            "revenue_usd": revenue,
            "ebitda_usd": ebitda,
        }
        for revenue in [nan, None, 0.0, -1.0, 1e6, 2e8, 999_999.99, 400.0]
        for ebitda in [nan, -0.0, -5.0]
    ),
]

_EXPORTS = [
    *export(FIRST_ID, HEADER),
    *export(FIRST_ID + 1, '"deal_id,company_name', "D-1,Acme", '"open', ""),
    *export(
        FIRST_ID + 2,
        '\N{BOM}"notes",extra,notes,extra, city',
        "a,1,b,2.5,x",
        '"",NA,"N/A", 7 ,',
        "a,1,b",
        first_line=7,
    ),
    *export(FIRST_ID + 3, "", "", "x", "x,y"),
    *export(FIRST_ID + 5, "", "x,y", "", "x", first_line=3),
    *export(
        FIRST_ID + 6,
        HEADER,
        *(record(company_name=f"Bad {i}", source="?") for i in range(30)),
    ),
    *export(
        FIRST_ID + 4,
        HEADER,
        record(),
        record(),
        *(
            record(company_name=name)
            for name in ['"A, ""B""\nC"', 'say "hi"', ' "x"', '""', '""""', "a\\"]
        ),
        *(record(company_name=name) for name in ['"x" ', '"x""']),
        *(
            record(company_name=cell, revenue_usd=cell)
            for cell in [" 5. ", "-.5e+3", "1e999", "1d", "0x1p3", "\t5"]
        ),
        *(
            record(company_name=f"M {cell}", revenue_usd=cell)
            for cell in ["NaN", "Infinity", "+7", '"8"', "٣", "1_0"]
        ),
        record() + ",",
        record(notes='"cut off'),
    ),
]

_UPDATES = [
    *(
        update(FIRST_ID + i, 1, **overrides)
        for i, overrides in enumerate(_DEAL_OVERRIDES)
    ),
    update(FIRST_ID - 1, 5, deal_id=" D-GONE\t", is_deleted=True),
    update(FIRST_ID - 2, 4, 90, deal_id="D-GONE"),
    *[update(FIRST_ID - 3, 2, 3, deal_id="d-1")] * 3,
    update(FIRST_ID - 4, 2, 3.0001, deal_id="D-LATE"),
    update(FIRST_ID - 5, 400, -300, deal_id="D-EARLY"),
]

_FIXES = [
    {
        "fix_id": FIRST_ID + i,
        "row_id": row_id,
        "field_name": name,
        "new_value": value,
        "fixed_at": NEW_YEAR,
    }
    for i, (row_id, name, value) in enumerate(
        [
            (FIRST_ID, "revenue_usd", "\t5e6 "),
            (FIRST_ID, "revenue_usd", "12.5M"),
            (FIRST_ID, "notes", "first"),
            (FIRST_ID, "notes", " second "),
            (FIRST_ID, "row_id", "3"),
            (FIRST_ID + 12, "ebitda_usd", " "),
            (FIRST_ID + 12, "city", None),
            (-1, "city", "Nowhere"),
        ]
    )
]

_PAIRS = [
    {
        "pair_id": FIRST_ID + i,
        "left_row_id": FIRST_ID + left,
        "right_row_id": FIRST_ID + right,
        "is_match": is_match,
        "reviewed_at": NEW_YEAR,
    }
    for i, (left, right, is_match) in enumerate(
        [(0, 1, True), (1, 0, False), (0, 1, None), (0, 0, True)]
    )
]

_EVENTS = [
    {
        "event_id": FIRST_ID + id_offset,
        "ts": ts,
        "event_type": event_type,
        "value": value,
        "props": " ",
    }
    for id_offset, ts, event_type, value in [
        (0, None, "view", 5.0),
        (0, datetime(2024, 1, 28, 23, 59), " SIGNUP", nan),
        (0, datetime(2024, 1, 28, 23, 59), "signup", 200.5),
        (1, datetime(2024, 1, 29), "view", 1.0),
        (1, datetime(2024, 1, 29), "purchase", 1.0),
        (2, None, "\t", nan),
        (2, None, "\t", nan),
    ]
]

_EDGE_CASE_ROWS = {
    "crm_deals": [
        deal(FIRST_ID + i, **overrides) for i, overrides in enumerate(_DEAL_OVERRIDES)
    ],
    "export_lines": _EXPORTS,
    "deal_updates": _UPDATES,
    "review_fixes": _FIXES,
    "reviewed_pairs": _PAIRS,
    "allowed_values": [{"field_name": "region", "allowed_value": "North"}],
    "value_aliases": [
        {"field_name": "region", "dirty": "n", "clean": "North"},
        {"field_name": "industry", "dirty": "n/a", "clean": "Unknown"},
        {"field_name": "source", "dirty": "", "clean": "Referral"},
    ],
    "events": _EVENTS,
    "lineitem": [
        {"l_orderkey": FIRST_ID, "l_quantity": nan, "l_returnflag": flag}
        for flag in [None, " A", "a", ""] * 50
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, prepending each table's edge-case rows."""
    for name, rows in _EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )
