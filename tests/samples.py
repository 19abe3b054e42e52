"""Synthetic input tables for tests. Nothing here is real order data."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.operators.profiles import FEATURES
from tillwise.schemas import BUCKET_SAVINGS_COLUMNS, BUCKET_SPEND_COLUMNS, Fields
from tillwise.sources.order_csv import EXPECTED_HEADER
from tillwise.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(38,4)": pa.decimal128(38, 4),
}


def make_arrow_table(rows: Iterable[Mapping], schema: Fields) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_order_line(
    invoice_no,
    stock_code,
    quantity,
    timestamp,
    price,
    customer_id,
    file_no=1,
    **overrides,
) -> dict:
    """Build an order line. Use ``with_line_seq`` to assign its ``line_seq``."""
    return {
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "description": "ITEM",
        "quantity": quantity,
        "invoice_ts": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "unit_price": Decimal(price),
        "customer_id": customer_id,
        "country": "United Kingdom",
        "file_no": file_no,
    } | overrides


def with_line_seq(lines: Iterable[dict]) -> list[dict]:
    return [row | {"line_seq": index} for index, row in enumerate(lines)]


def make_invoice(
    invoice_no: str, timestamp, customer_id: int, total, total_initial=None
) -> dict:
    """Build a saved invoice with the full amount in the lowest price bucket and the other buckets unset."""
    total = Decimal(total)
    total_initial = total if total_initial is None else Decimal(total_initial)
    return {
        "invoice_no": invoice_no,
        "invoice_ts": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "customer_id": customer_id,
        "total": total,
        "total_initial": total_initial,
        "savings": total - total_initial,
        "cancelled_amount": total if invoice_no.startswith("C") else Decimal(0),
        BUCKET_SPEND_COLUMNS[0]: total,
        BUCKET_SAVINGS_COLUMNS[0]: total - total_initial,
    }


# Skewed keys: one customer gets a third of the rows. Includes an ID too large to represent exactly as a double.
_CUSTOMER_IDS = [7] * 15 + list(range(100, 127)) + [0, -5, 2**62 + 1]


def _random_timestamp(rng: random.Random, start: datetime, days: int) -> datetime:
    """Return a random timestamp biased towards ties, midnight boundaries and daylight saving time gaps."""
    offsets = [
        0,
        0,
        1,
        -1,
        9_000_000_000,
        25_199_000_000,
        25_200_000_000,
        43_200_000_000,
        72_000_000_000,
    ]
    day = rng.choice(
        [
            rng.randrange(0, days + 1, 10),
            rng.randrange(days),
            days - rng.randrange(10),
            132,
        ]
    )
    return start + timedelta(days=day, microseconds=rng.choice(offsets))


def make_edge_case_lines(rng: random.Random) -> list[dict]:
    stock_codes = ["A"] * 8 + [
        "a",
        " A",
        "007",
        "7",
        "",
        "É",
        "\U0001d538",
        "Ａ",
        "POST",
        "post",
        "M",
        "DOT",
        *"EFGHIJKL",
    ]
    prices = [
        "1",
        "1",
        "1",
        "2.5",
        "2.5",
        "0.01",
        "0.0099",
        "0",
        "-3",
        "7.1234",
        "15",
        "40",
    ]
    file_nos = [-3, 2, 5, 6, 9, 12, 2**40]
    lines = []
    for i in range(260):
        invoice_no = rng.choice(
            ["", "", "", "C", "c", " C", "0", "\U0001d538", "Ａ"]
        ) + str(i % 210)
        timestamp = _random_timestamp(rng, datetime(2010, 11, 1), 440)
        customer_id = rng.choice(_CUSTOMER_IDS)
        file_no = rng.choice(file_nos)
        for _ in range(400 if i == 5 else rng.randint(1, 6)):
            row = make_order_line(
                invoice_no,
                rng.choice(stock_codes),
                rng.choice([1, 1, 2, 12, 0, -1, -2]),
                timestamp,
                rng.choice(prices),
                customer_id,
                file_no,
            )
            overrides = rng.choice(
                [{}] * 30
                + [{column: None} for column in row if column != "file_no"]
                + [
                    {"country": country}
                    for country in ("France", "united kingdom", "", "United Kingdom ")
                ]
                + [
                    {"invoice_ts": timestamp + timedelta(days=2)},
                    {"customer_id": 101},
                    {"file_no": rng.choice(file_nos)},
                ]
                + [{"description": 'say "x", y'}, {"stock_code": f"N{file_no}"}]
            )
            lines.append(row | overrides)
    lines += [row | {"file_no": rng.choice(file_nos)} for row in rng.sample(lines, 120)]
    lines += [
        make_order_line(
            "huge", "GOLD", 2**31 - 1, "2011-11-30 10:00", "99999999.9999", 200, 5
        ),
        make_order_line("bought", "E", 4, "2011-11-20 10:00", "5", 201, 5),
        make_order_line("Cbought", "E", -4, "2011-11-21 10:00", "5", 201, 6),
        make_order_line("nothing", "E", 0, "2011-12-01 00:00", "5", 202, 6),
        make_order_line(
            None, "E", 1, "2011-12-01 00:00", "5", 202, 14, country="Nowhere"
        ),
    ]
    rng.shuffle(lines)
    return with_line_seq(lines)


def make_edge_case_invoices(rng: random.Random) -> list[dict]:
    rows = []
    for number in range(180, 420):
        prefix = rng.choice(["", "", "", "C", "0"])
        total = rng.choice(
            [0, 10, 10, 50, 1000, Decimal("1000.01"), Decimal("0.0001")]
        ) * (-1 if prefix == "C" else 1)
        timestamp = _random_timestamp(rng, datetime(2009, 11, 2), 360)
        rows.append(
            make_invoice(
                f"{prefix}{number}",
                timestamp,
                rng.choice(_CUSTOMER_IDS),
                total,
                rng.choice([total, total, 0, 12]),
            )
        )
    refunds = [
        ("s1", 300, 20),
        ("Cs1", 300, -20),
        ("s2", 301, 0),
        ("Cs3", 302, -9),
        ("s4", 303, 102),
        ("Cs4", 303, -2),
    ]
    return rows + [
        make_invoice(invoice_no, "2010-10-01 12:00", customer_id, total)
        for invoice_no, customer_id, total in refunds
    ]


# Synthetic malformed and edge-case CSV records, mapped to their expected parse status.
CSV_RECORD_CASES = {
    "0,900,A,PLAIN,6,2012-01-03 10:23:00,3.1,101.0,United Kingdom": "good",
    '"1","900","B","A ""B"", C","-0","2012-02-29 23:59:59","99999999.9999","999999999999999999","France"': "good",
    ',,,"",,,,,': "good",
    "2,901,NEW, padded\t\r \\ ,-2147483648,2012-03-11 02:30:00,0.5,7,United Kingdom": "good",
    "3,200,A,known invoice,0000000000000000000012,2012-01-04 00:00:00,1,7.0,United Kingdom": "good",
    '4,902,A,"'
    + 'long, ""text"" ' * 5000
    + '",1,2012-01-05 08:00:00,2,7,United Kingdom': "good",
    '5,903,A,"""",1,2012-01-05 08:00:00,2,7,United Kingdom': "good",
    "6,904,A,cut off,1,2012-01": "bad_shape",
    "7,904,A,extra,1,2012-01-05 08:00:00,2,7,United Kingdom,": "bad_shape",
    '8,904,A,9" stray,1,2012-01-05 08:00:00,2,7,United Kingdom': "bad_shape",
    '9,904,A,"unclosed,1,2012-01-05 08:00:00,2,7,United Kingdom': "bad_shape",
    '10,904,A,"closed" late,1,2012-01-05 08:00:00,2,7,United Kingdom': "bad_shape",
    " ": "bad_shape",
    EXPECTED_HEADER: "bad_value",
    "11,904,A,x,2147483648,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
    "12,904,A,x,+1,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
    "13,904,A,x, 1,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
    "14,904,A,x,١,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
    "15,904,A,x,1\r,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
    "16,904,A,x,1,2011-02-29 08:00:00,2,7,United Kingdom": "bad_value",
    "17,904,A,x,1,2012-01-05 24:00:00,2,7,United Kingdom": "bad_value",
    "18,904,A,x,1,2012-01-05 23:59:60,2,7,United Kingdom": "bad_value",
    "19,904,A,x,1,2012-1-5 08:00:00,2,7,United Kingdom": "bad_value",
    "20,904,A,x,1,2012-01-05 08:00:00,2.00001,7,United Kingdom": "bad_value",
    "21,904,A,x,1,2012-01-05 08:00:00,1e2,7,United Kingdom": "bad_value",
    "22,904,A,x,1,2012-01-05 08:00:00,2,7.5,United Kingdom": "bad_value",
    "-1,904,A,x,1,2012-01-05 08:00:00,2,7,United Kingdom": "bad_value",
}


def make_edge_case_raw_text() -> list[dict]:
    conflicting_record = "0,905,NEW,same time,1,2012-03-11 02:30:00,9,8,United Kingdom"
    files = {
        "a b+c%20.csv": [EXPECTED_HEADER, *CSV_RECORD_CASES, ""],
        "_Z=1:x.txt": [EXPECTED_HEADER, conflicting_record, conflicting_record],
        "header only.csv": [EXPECTED_HEADER],
        "marked.csv": ["﻿" + EXPECTED_HEADER, conflicting_record],
        "blank first.csv": ["", EXPECTED_HEADER, conflicting_record],
        "ignored.CSV": [EXPECTED_HEADER, conflicting_record],
    }
    return [
        {"file_name": name, "line_no": 3 * index - 4, "raw_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def make_edge_case_panel(num_customers: int = 120, seed: int = 0) -> list[dict]:
    """Build a heavy-tailed panel with constant columns, non-finite values, duplicate vectors, a single-class label and a missing class."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(4, len(FEATURES)))
    rows = []
    for customer_id in range(num_customers):
        cluster = 0 if customer_id % 3 == 0 else customer_id % 4
        values = centroids[cluster] * (1 + 0.2 * rng.pareto(2)) + rng.normal(
            0, 0.3, len(FEATURES)
        )
        for day in range(customer_id % 3, 4):
            snapshot_values = (
                centroids[0]
                if customer_id % 3 == 0
                else values + rng.normal(0, 0.05, len(FEATURES))
            )
            row = {
                name: round(10 * value) if "int" in dtype else value
                for (name, dtype), value in zip(
                    FEATURES.items(), snapshot_values.tolist()
                )
            }
            row |= {
                "spent_std": 0.1,
                "savings_min": 0.0,
                "cancel_ratio": [None, np.nan, -np.inf, 0.0, -0.1][
                    customer_id % 5 * (customer_id % 3 > 0)
                ],
            }
            scores = {
                "r": 1 + (row["recency"] > 0),
                "f": 3,
                "m": 1 + 3 * (row["spent_sum"] > 0),
                "d": 1 + cluster,
                "c": 1 + (customer_id == 4),
            }
            keys = {
                "customer_id": customer_id,
                "snapshot_date": date(2009, 3, 8 + day),
                "last_invoice_ts": datetime(2009, 3, 8, 2, 30, 0, customer_id),
            }
            rows.append(
                keys | row | scores | {"rfmdc": int("".join(map(str, scores.values())))}
            )
    return rows


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build small input tables covering nulls, ties, duplicates, extreme values and unusual strings."""
    rng = random.Random(seed)
    paths_by_file_no = {
        -4: "customer/xgb-early.csv",
        -3: "invoice/first.csv",
        1: "invoice/empty.txt",
        2: "invoice/stat.txt",
        3: "Invoice/other.csv",
        4: "customer/STAT.TXT",
        5: "invoice/first.csv",
        6: "invoice/partial.csv.tmp",
        7: "customer/train.txt",
        8: "customer/kill.txt",
        9: "invoice/more.csv",
        10: "customer/xgb-a.txt",
        11: "customer/xgb-none.csv",
        13: "customer/xgb-unknown.csv",
        15: "customer/stat.txt",
    }
    requested_ids = {
        -4: [7],
        10: [*_CUSTOMER_IDS, None, 999, 300, 301],
        13: [998, 999],
        20: [None],
        21: [126],
        22: [300],
    }
    return {
        "order_lines": make_edge_case_lines(rng),
        "order_csv_rows": make_edge_case_raw_text(),
        "saved_invoices": make_edge_case_invoices(rng),
        "saved_prices": [
            {"stock_code": code, "initial_price": Decimal(price)}
            for code, price in {"A": 2, "OLD": 2, "E": 0, "F": -1}.items()
        ],
        "score_requests": [
            {"file_no": file_no, "list_pos": 0, "customer_id": customer_id}
            for file_no, ids in requested_ids.items()
            for customer_id in ids
        ],
        "inbox_files": [
            dict(
                zip(("folder", "file_name"), path.split("/")),
                file_no=file_no,
                arrived_ts=datetime(2011, 1, 1),
            )
            for file_no, path in paths_by_file_no.items()
        ],
        "customer_panel": make_edge_case_panel(seed=seed),
    }
