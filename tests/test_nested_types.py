"""Values inside lists and maps of an export must have the declared types too."""

import json

from reviewlens import schemas
from reviewlens.sources.collections import CORRUPT, parse_json_lines


def test_nested_values_of_other_types_are_quarantined(spark):
    # Made-up products.
    right = [{"asin": "1", "related": {"also_bought": ["12", None]}, "categories": [["a", "b"], []]}, {"asin": "2", "related": None, "salesRank": {"x": 3}}, {}]
    wrong = [{"asin": 3}, {"related": {"also_bought": [12]}}, {"categories": [["a", {"b": 1}]]}, {"categories": [["a", ["b"]]]}, {"salesRank": {"x": "many"}}]
    lines = spark.createDataFrame([(json.dumps(x),) for x in right + wrong], "value string")
    rows = parse_json_lines(lines, schemas.META).collect()
    assert [r[CORRUPT] for r in rows] == [None] * len(right) + [json.dumps(x) for x in wrong]
    assert rows[0].related == {"also_bought": ["12", None]} and rows[0].categories == [["a", "b"], []]
