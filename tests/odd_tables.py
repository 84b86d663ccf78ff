"""Small edge-case tables with many nulls, ties, duplicates and extreme values.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import make_arrow_table, format_invoice_time, make_line
from tillroll.functions.csv_fields import HEADER
from tillroll.schema import FEED_DELIVERY

CODES = [
    "9",
    "20",
    "020",
    "20 ",
    "a",
    "A",
    "m",
    "M",
    "POST",
    "Poster",
    "gift_1",
    "giftwrap",
    "",
]
# These two sort differently by code point and by UTF-16 code unit.
CODES += ["\uff5e", "\U0001f381"]
BUNDLE = ["B1", "B2", "B3", "B4"]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    " ",
    "LATEST MUG",
    "found in bay 2",
    "TEA + CAKE\t",
    "CUP  +  SAUCER",
    'CRÈME CAFÉ, 8" (SECONDS)',
    "S\\M 50% a.b",
    "\U0001f381" * 45,
    "LONG " * 600 + "but broken",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2/30/2024 9:00",
    "1/2/24 9:00",
    "1/2/2024 9:00:00",
    "1/2/2024 24:00",
    "1/2/2024 9:00\n",
    " 1/2/2024 9:00",
    "1/2/0000 9:00",
    "2024-01-02 09:00",
    "03/10/2024 02:30",
    "11/5/2023 1:30",
    "2/29/2024 23:59",
]
EDGE_CASE_VALUES = {
    "invoice_no": [None, "", "7"],
    "stock_code": [None],
    "description": EDGE_CASE_DESCRIPTIONS,
    "quantity": [None, 0, -1, -40, 2**31 - 1, -(2**31)],
    "invoice_date": EDGE_CASE_DATES,
    "unit_price": [None, Decimal(0), Decimal("-2.5"), Decimal("0.001")],
    "customer_id": [None, -3, 2**40],
    "country": [None, "", "uk", "UK ", "Zürgau"],
}
MALFORMED_CSV_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    HEADER + ",Extra",
    "1,A,TOO FEW",
    "1,A,MUG,1,1/2/2024 9:00,1,1,UK,too many",
    '1,A,MUG,12 pcs,1/2/2024 9:00,"2,50",guest,UK',
    '1,007,"",+3,1/2/2024 9:00,-1.0005,17850.0," UK "',
    "1,A,MUG,2147483648,1/2/2024 9:00,1,1,UK",
    "1,A,MUG,-2147483648,1/2/2024 9:00,999999999999999.9995,1,UK",
    "1,A,MUG,1,1/2/2024 9:00,1.,9223372036854775808,UK",
    "1,A,MUG,1,1/2/2024 9:00,1e3,1.00,UK",
    '1,A,"ENDS IN \\",1,1/2/2024 9:00,1,1.5,UK',
    '"1","A","""",1,2/30/2024 9:00,1,1,',
    "#1,A,MUG,\u0663,1/2/2024 9:00,1,1,UK",
    ",,,,,,,",
]
RULES = [
    ("code", "m"),
    ("code", "m"),
    ("code", "20 "),
    ("prefix", "GIFT"),
    ("prefix", "0"),
    ("prefix", "b_"),
    ("keyword", "café"),
    ("keyword", "(seconds)"),
    ("keyword", "s\\m"),
    ("keyword", "a.b"),
    ("keyword", "but BROKEN"),
    ("keyword", "\U0001f381\U0001f381"),
    ("keyword", ""),
    ("keyword", None),
    ("suffix", "9"),
    (None, "MUG"),
]


def _inject_edge_cases(row: dict, rng: random.Random, probability: float) -> dict:
    return {
        column: (
            rng.choice(EDGE_CASE_VALUES[column])
            if rng.random() < probability
            else row[column]
        )
        for column in EDGE_CASE_VALUES
    }


def make_edge_case_lines(rng: random.Random, invoice_numbers: range) -> list[dict]:
    """Generate invoice lines, skewed so that about a third of the invoices belong to one customer.

    Some invoices span midnight or a quarter boundary, and some have returns.
    """
    rows = []
    for invoice_no in invoice_numbers:
        customer_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 30)
        day = (
            datetime(2024, 3, 31)
            if invoice_no % 17 == 0
            else datetime(2023, 9, 1) + timedelta(rng.randrange(400))
        )
        invoice_ts = day + timedelta(hours=rng.choice([0, 9, 9, 23]), minutes=58)
        codes = rng.sample(CODES, rng.choice([1, 1, 2, 2, 3, 4, 7, 12]))
        codes += BUNDLE if invoice_no % 4 == 0 else [f"R{rng.randrange(40)}"]
        for line_index, code in enumerate(codes):
            sale = make_line(
                invoice_no=str(invoice_no),
                stock_code=code,
                description=f"THING {code}",
                quantity=rng.choice([1, 2, 2, 60]),
                invoice_date=format_invoice_time(
                    invoice_ts + timedelta(minutes=line_index // 2)
                ),
                unit_price=Decimal(rng.choice(["0.1", "0.2", "2.5"])),
                customer_id=customer_id,
            )
            rows += [_inject_edge_cases(sale, rng, 0.05)] * rng.choice([1, 1, 1, 1, 2])
            if rng.random() < 0.1:
                return_offset = timedelta(
                    minutes=line_index // 2 + rng.choice([-1, 0, 5, 1440, 1441, 60_000])
                )
                rows.append(
                    {
                        **sale,
                        "invoice_no": f"C{invoice_no}",
                        "quantity": -1,
                        "invoice_date": format_invoice_time(invoice_ts + return_offset),
                    }
                )
    return rows


def make_edge_case_history(seed: int = 0) -> list[dict]:
    return [
        *make_edge_case_lines(random.Random(seed), range(110)),
        make_line(customer_id=90, invoice_no=None, stock_code="in no basket"),
        make_line(customer_id=91, invoice_date="pending"),
        make_line(customer_id=92, quantity=-2),
        make_line(
            customer_id=94,
            invoice_no=None,
            stock_code=None,
            invoice_date="10/20/2024 9:00",
        ),
        make_line(
            customer_id=93,
            quantity=2**31 - 1,
            unit_price=Decimal("999999999999999.999"),
        ),
    ]


def make_edge_case_feed(seed: int = 0) -> list[dict]:
    """Generate out-of-order feed records with duplicates, corrections and voids.

    Some invoice numbers overlap with the historical data.
    """
    rng = random.Random(seed + 1)
    deliveries = []
    for line_id, row in enumerate(make_edge_case_lines(rng, range(95, 125))):
        received_at = datetime(2024, 3, 31) + timedelta(
            hours=rng.choice([1, 10, 24, 50]), minutes=58
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            deliveries += [
                {"line_id": line_id, "received_at": received_at, **row}
            ] * rng.choice([1, 1, 2])
            received_at += timedelta(hours=rng.choice([0, 30]), microseconds=1)
            row = _inject_edge_cases(row, rng, 0.2)
    rng.shuffle(deliveries)
    return deliveries


def _to_csv_line(row: dict) -> str:
    fields = [
        "" if value is None else str(value).replace("\n", "") for value in row.values()
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
        for field in fields
    )


def write_edge_case_tables(
    output_dir: Path, keep_rows: bool = True, seed: int = 0
) -> str:
    """Write all five input tables (schema only if `keep_rows` is false) and return the output directory."""
    csv_files = {
        "sound.csv": [
            HEADER,
            *map(
                _to_csv_line, make_edge_case_lines(random.Random(seed + 2), range(25))
            ),
        ],
        "damaged.csv": [HEADER, *MALFORMED_CSV_LINES],
        "numbers.csv": [HEADER, "1,2147483648,9223372036854775808,-0,,1.5,+7,12 "],
        "header_only.csv": [HEADER],
    }
    raw_rows = [
        (name, line_no, line)
        for name, lines in csv_files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    labels = [
        *((text, True) for text in EDGE_CASE_DESCRIPTIONS),
        *((f"THING {code}", False) for code in CODES),
        ("", None),
    ]
    tables = {
        "invoice_lines": make_arrow_table(make_edge_case_history(seed)),
        "invoice_feed": make_arrow_table(make_edge_case_feed(seed), FEED_DELIVERY),
        "invoice_csv": pa.table(
            list(zip(*raw_rows)), ["file_name", "line_no", "raw_text"]
        ),
        "exclusion_rules": pa.table(
            [range(len(RULES)), *zip(*RULES)], ["rule_id", "rule_kind", "rule_text"]
        ),
        "description_labels": pa.table(
            [range(len(labels)), *zip(*labels)], ["label_id", "description", "is_admin"]
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
