"""Literal-line parsing against a brute-force parse, catalogue upserts, review merges."""

import ast
import math

import pyarrow.parquet as pq
import pytest
from reviewlens.sources import stored

# Made-up delivery lines covering the literal forms and corrupt shapes.
ODD_LINES = [
    "{'asin': 'X1', 'title': u'caf\\xe9', 'price': 3, 'isGift': True, 'brand': None}",
    '{"asin": "X2", "salesRank": {"Sports &amp; Outdoors": 5, "Toys": 2}, "categories": [("a", "b")]}',
    "{'asin': 'X3', 'related': {'also_bought': ['X1', 'X2']}, 'description': 'line\\nbreak'}\r",
    "dict(asin='X4', title='x')",
    "__import__('os').getcwd()",
    "{'asin': 'X5', 'title': 'cut",
    "{'title': 'no asin'}",
    "{'asin': 5}",
    "   ",
    "[1, 2]",
]


def brute_force(line):
    """The expected record of one line, parsed independently in plain Python."""
    if not line.strip():
        return "blank"
    try:
        value = ast.literal_eval(line.strip())
    except Exception:
        return None
    if not isinstance(value, dict) or not isinstance(value.get("asin"), str):
        return None
    price = value.get("price")
    return {
        "asin": value["asin"],
        "title": value.get("title"),
        "price": float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None,
        "salesRank": value.get("salesRank"),
        "categories": [list(x) for x in value["categories"]] if value.get("categories") is not None else None,
        "related": value.get("related"),
        "description": value.get("description"),
        "brand": value.get("brand"),
    }


def check(parsed_rows, lines):
    by_key = {(r.source_file, r.line_no): r for r in parsed_rows}
    for (source, line_no, line) in lines:
        expected = brute_force(line)
        if expected == "blank":
            assert (source, line_no) not in by_key
            continue
        row = by_key[(source, line_no)]
        if expected is None:
            assert row.corrupt_record == line and row.asin is None
            continue
        assert row.corrupt_record is None
        for key, value in expected.items():
            got = getattr(row, key)
            if isinstance(value, float):
                assert math.isclose(got, value)
            else:
                assert got == value, (key, got, value)


def test_table_in_batches_keeps_latest_and_takes_a_batch_once(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, t long, v string"
    add = lambda rows, batch_id: stored.write_batch(spark.createDataFrame(rows, schema), path, batch_id)
    rows = lambda order: sorted(map(tuple, stored.current_rows(spark, path, ["k"], order).collect()))
    add([("a", 1, "a1"), ("b", 5, "b5")], 0)
    add([("a", 3, "a3"), ("b", 2, "b2")], 1)
    add([("a", 9, "ignored")], 1)
    assert rows(["t"]) == [("a", 3, "a3"), ("b", 5, "b5")]
    add([("c", 0, "c0"), ("a", 2, "a2"), ("b", 5, "later")], 10)
    assert rows(["t"]) == [("a", 3, "a3"), ("b", 5, "later"), ("c", 0, "c0")]
    assert rows(None) == [("a", 2, "a2"), ("b", 5, "later"), ("c", 0, "c0")]
