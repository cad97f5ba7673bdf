"""The partner CSV parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from orderlens.contract import MISSING_TOKENS, REQUIRED_COLUMNS
from orderlens.sources import partner_csv
from tests.helpers import assert_same_rows


def _fields(text: str) -> list[str]:
    return next(csv.reader([text]))


def brute_force(lines: pd.DataFrame) -> tuple[pd.DataFrame, dict[int, bool]]:
    rows, accepted = [], {}
    for export_id, group in lines.sort_values("line_no").groupby("export_id"):
        texts = []
        for line_no, line in zip(group["line_no"], group["line"]):
            text = line[:-1] if line.endswith("\r") else line
            if line_no == 1 and text.startswith("﻿"):
                text = text[1:]
            texts.append((line_no, text))
        header = [h.strip() for h in _fields(texts[0][1])]
        data = [(n, _fields(t)) for n, t in texts[1:] if t != ""]
        ok = all(c in header for c in REQUIRED_COLUMNS) and all(len(f) <= len(header) for _, f in data)
        accepted[int(export_id)] = ok
        if not ok:
            continue
        for n, f in data:
            record = {"export_id": int(export_id), "line_no": int(n)}
            for c in REQUIRED_COLUMNS:
                i = header.index(c)
                v = f[i] if i < len(f) else None
                record[c] = None if v is None or v in MISSING_TOKENS else v
            rows.append(record)
    return pd.DataFrame(rows, columns=["export_id", "line_no", *REQUIRED_COLUMNS]), accepted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_matches_plain_reading(spark, request, folder):
    source = request.getfixturevalue(folder)
    path = os.path.join(source, "export_lines.parquet")
    expected, accepted = brute_force(pd.read_parquet(path))
    parsed = partner_csv.ingest(spark.read.parquet(path))
    assert_same_rows(parsed.rows.toPandas(), expected)
    files = {r["export_id"]: r["accepted"] for r in parsed.files.collect()}
    assert files == accepted


def test_header_variants(spark):
    # Made-up partner files: a byte-order mark and padded names, another column order
    # with an extra column, a missing status column, and a line with one field too many.
    lines = [
        (1, 1, 1, "﻿ order_id ,customer_id,date,product,category,quantity,unit_price,status\r"),
        (2, 1, 2, 'ORD-1,CUST-1,2024-01-01,"a, b",x,1,2.00,completed\r'),
        (3, 2, 1, "status,channel,unit_price,quantity,category,product,date,customer_id,order_id"),
        (4, 2, 2, "pending,web,1.50,3,y,cup,2024-02-02,CUST-2,ORD-2"),
        (5, 2, 3, ""),
        (6, 2, 4, "NA,web,1.50,3,y,cup,2024-02-02"),
        (7, 3, 1, "order_id,customer_id,date,product,category,quantity,unit_price,Status"),
        (8, 3, 2, "ORD-3,CUST-3,2024-03-03,pen,z,1,1.00,completed"),
        (9, 4, 1, "order_id,customer_id,date,product,category,quantity,unit_price,status"),
        (10, 4, 2, "ORD-4,CUST-4,2024-04-04,pen,z,1,1.00,completed,extra"),
    ]
    df = spark.createDataFrame(lines, "line_id long, export_id long, line_no int, line string")
    parsed = partner_csv.ingest(df)
    files = {r["export_id"]: (r["accepted"], r["missing_columns"]) for r in parsed.files.collect()}
    assert files == {1: (True, []), 2: (True, []), 3: (False, ["status"]), 4: (False, [])}
    rows = {(r["export_id"], r["line_no"]): r.asDict() for r in parsed.rows.collect()}
    assert set(rows) == {(1, 2), (2, 2), (2, 4)}
    assert rows[(1, 2)]["product"] == "a, b"
    assert rows[(1, 2)]["status"] == "completed"
    assert rows[(2, 2)]["order_id"] == "ORD-2" and rows[(2, 2)]["status"] == "pending"
    assert rows[(2, 4)]["status"] is None and rows[(2, 4)]["order_id"] is None
    checked = {r["export_id"]: r["missing_columns"] for r in partner_csv.header_check(df).collect()}
    assert checked[3] == ["status"] and checked[1] == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_header_check_matches_plain_reading(spark, request, folder):
    source = request.getfixturevalue(folder)
    path = os.path.join(source, "export_lines.parquet")
    lines = pd.read_parquet(path)
    expected = []
    for export_id, group in lines[lines["line_no"] == 1].groupby("export_id"):
        text = group["line"].iloc[0]
        text = text[:-1] if text.endswith("\r") else text
        text = text[1:] if text.startswith("﻿") else text
        names = [h.strip() for h in _fields(text)]
        missing = [c for c in REQUIRED_COLUMNS if c not in names]
        expected.append((int(export_id), tuple(names), tuple(missing), not missing))
    got = [
        (r["export_id"], tuple(r["header_columns"]), tuple(r["missing_columns"]), r["passes"])
        for r in partner_csv.header_check(spark.read.parquet(path)).collect()
    ]
    assert got == sorted(expected)
