"""Edge-case rows for every table. All test data here, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DEAL = date(2023, 3, 1)
DUE = date(2023, 4, 1)
NEVER = date(2200, 1, 1)

# User IDs above those in the source data. STRANGER has no row in any user table.
A, B, C, D, E, NEWCOMER, STRANGER = range(900_001, 900_008)

# These two characters sort in the opposite order under UTF-16.
WIDE, ASTRAL = "～", "\U0001f600"

_REPAYMENT_OUTCOMES = [
    ("2023-04-01", "100"),
    ("2023-03-01", "-3.5"),
    ("2023-02-28", "1e3"),
    ("2023-04-02", "+5"),
    (" 2023-03-05", ".5"),
    ("2023-3-5", "5."),
    ("2023-02-30", "１２"),
    ("2023-03-05\n", "7\n"),
    ("2023-03-05T00:00", ""),
    ("0000-01-01", "NaN"),
    ("2023-03-20", None),
    (None, "8"),
]

_RAW_LINES = [
    f"{A},7,1,2023-02-01,10.5,2023-01-30,10.5",
    f"{B},7,1,2023-02-02,,\\N,",
    f"{B},8,1,2024-04-01,-0.5,2200-01-01,\\N",
    f"{B},8,1,2024-04-01,-0.5,2200-01-01,\\N",
    f"{'9' * 18},0,{'9' * 9},2024-02-29,1,,",
    f"{'9' * 19},1,1,2024-04-01,1,,",
    f"1,1,{'1' * 10},2024-04-01,1,,",
    "1,1,1,2023-02-29,1,,",
    "1,1,1,2024-04-01,1,2024-13-01,",
    ",1,1,2024-04-01,oops,,",
    "-1,1,1,2024-04-01,1,,",
    " 1,1,1,2024-04-01,1,,",
    "1,1,1,2024-04-01,1,,1\n",
    '1,1,1,2024-04-01,"1,5",,',
    "1,1,\\N,2024-04-01,1,,",
    ",,,,,,",
    "USER_ID,listing_id,order_id,due_date,due_amt,repay_date,repay_amt",
    "",
    None,
]


def _make_right_skewed_tree(depth: int) -> dict:
    """Build a decision tree of the given depth in which every left child is a leaf."""
    node = {"leaf_index": depth, "leaf_value": 1.0, "leaf_count": 1}
    for level in reversed(range(depth)):
        node = {
            "split_index": level,
            "split_feature": level % 2,
            "split_gain": 0.5,
            "threshold": 2.0 if level % 2 else level,
            "decision_type": "<=",
            "default_left": False,
            "internal_value": 0,
            "internal_count": depth - level + 1,
            "left_child": {"leaf_index": level, "leaf_value": -1.0, "leaf_count": 1},
            "right_child": node,
        }
    return node


EDGE_CASE_ROWS = {
    "train_loans": [
        *[
            (
                loan_id,
                (A, B, C, D, E, STRANGER)[loan_id % 6],
                DEAL,
                DUE,
                100.0,
                *repayment,
            )
            for loan_id, repayment in enumerate(_REPAYMENT_OUTCOMES)
        ],
        (20, A, DEAL, DEAL, 0.0, "2023-03-01", "0"),
        (21, A, DEAL, DEAL - timedelta(3), -40.0, "2023-02-20", "40"),
        (22, B, DEAL, DEAL + timedelta(70), 55.5, "2023-03-10", "55.5"),
        (23, C, date(2021, 1, 1), date(2021, 2, 1), 9.0, "\\N", "\\N"),
    ],
    "test_loans": [
        (0, A, DEAL, DEAL, 10.0),
        (31, NEWCOMER, DEAL, DEAL - timedelta(2), 20.0),
        (32, STRANGER, DEAL, DEAL + timedelta(50), -30.0),
        (33, C, DEAL, DUE, 0.0),
    ],
    "listing_info": [
        (0, 0, 7.0, 100.0),
        (1, None, None, None),
        (2, 3, 0.0, -5.0),
        (31, 12, 1e9, 1e12),
    ],
    "user_info": [
        (A, "男", 9, WIDE, "p01", None, DEAL),
        (A, "男", 9, ASTRAL, None, "c", DEAL),
        (A, "male", 70, "p02", "p02", "c", DEAL),
        (B, "女", 30, "p01", "p01", "c", DEAL - timedelta(9)),
        (B, None, None, None, None, None, DEAL),
        (C, "Male", 10, WIDE, "", 'a "b",\nc', DEAL),
        (C, "Male", 10, WIDE, "", 'a "b",\nc', DEAL),
        (D, "", 100, "\\N", "P01", " ", DEAL),
        (E, "female", -1, "p01 ", "9", "", DEAL),
        (NEWCOMER, "other", 101, "unseen", "p01", "unseen", DEAL),
    ],
    "user_taglist": [
        (A, None, DEAL),
        (A, f'a||a|{WIDE}|{ASTRAL}|.*|(|\\N| a|A|"q",\t\\|line\r\nbreak|', DEAL),
        (A, "gone", DEAL - timedelta(1)),
        (B, "", DEAL),
        (C, "\\N", DEAL),
        (C, "NULL", DEAL),
        (D, None, DEAL),
        (E, "|".join(map(str, range(1500))), DEAL),
        (NEWCOMER, "only-in-test", DEAL),
    ],
    "user_behavior_logs": [
        *[(A, datetime(2023, 3, 1), 2)] * 9,
        *[(A, datetime(2023, 2, 28, 23, 59, 59, 999_999), 10)] * 10,
        *[(A, None, -1)] * 9,
        (B, None, None),
        (B, datetime(2023, 1, 1), None),
        (NEWCOMER, datetime(2023, 1, 1), 7),
    ],
    "user_repay_logs": [
        *[(A, 7, 1, date(2023, 2, 1), 10.5, NEVER, None)] * 2,
        (A, 7, None, date(2023, 2, 28), None, DEAL, None),
        (A, 7, 2, DEAL, 99.0, date(2022, 1, 1), 0.0),
        (A, 7, 2, DEAL, 99.0, date(2022, 1, 1), -0.0),
        (B, 9, None, date(2023, 1, 1), None, None, None),
        (C, 10, 1, date(2023, 1, 1), -1.0, NEVER, 3.0),
        *[(D, 11, 1, date(2023, 1, 1), 5.0, date(2023, 1, 1), None)] * 2,
    ],
    "submission_sample": [
        (0, DEAL),
        *[(31, DEAL - timedelta(2))] * 2,
        *[(32, DEAL + timedelta(50 - days)) for days in (-1, 0, 31, 32, 33)],
        (99, DEAL),
    ],
    "repay_log_lines": [
        (10**12 + index, "odd.csv", line) for index, line in enumerate(_RAW_LINES)
    ],
    "saved_models": [
        ("deep", "regression", 1, 2, ["x", "y", "unused"]),
        ("lone", "regression", 1, 1, ["x"]),
    ],
    "saved_trees": [
        (10**6, "deep", 1, 0, 1.0, json.dumps(_make_right_skewed_tree(140), indent=1)),
        (10**6 + 1, "deep", 2, 0, 1.0, json.dumps(_make_right_skewed_tree(1))),
        (10**6 + 2, "lone", 1, 0, 1.0, json.dumps(_make_right_skewed_tree(0))),
    ],
}


def write_edge_case_book(source_dir: Path, target_dir: Path) -> str:
    """Copy a loan book, writing each table as a directory of two Parquet files: source rows and edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table, table_dir = (
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "given.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(source_table.column_names, row)) for row in rows],
            source_table.schema,
        )
        pq.write_table(edge_case_table, table_dir / "odd.parquet")
    return str(target_dir)
