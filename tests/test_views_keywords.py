"""Dashboard views and segment keywords, checked against the jobs they summarise."""
from reviewlens.plans import reports, text


def test_report_views_summarise_the_published_reports(spark, sf_dir):
    published = reports.run_rankings(spark, sf_dir).collect()
    views = reports.report_views(spark, sf_dir).collect()
    assert len(views) == len(published)
    by_report = {}
    for r in published:
        by_report.setdefault(r.report, {})[r.item] = r
    sheets = {sheet: report for sheet, report, _, _ in reports.WORKSHEETS}
    for v in views:
        row = by_report[sheets[v.worksheet]][v.item]
        assert v.record_count == 1 and v.sum_value_1 == row.value_1 and v.sum_value_2 == row.value_2
    for sheet, _, sort, descending in reports.WORKSHEETS:
        ordered = sorted((v for v in views if v.worksheet == sheet), key=lambda v: v.sort_position)
        assert [v.sort_position for v in ordered] == list(range(1, len(ordered) + 1))
        sums = [v[f"sum_{sort}"] for v in ordered]
        assert sums == sorted(sums, reverse=descending)
    firsts = {v.worksheet: v for v in views if v.sort_position == 1}
    selling = [v.sum_value_1 for v in views if v.worksheet == "Best selling products"]
    assert firsts["Best selling products"].sum_value_1 == min(selling)


def test_report_view_sums_counts_attributes_and_filters(spark):
    # Made-up report rows: one item appears twice.
    rows = spark.createDataFrame(
        [("a", 1.0, "x"), ("a", 2.0, "x"), ("b", 5.0, "y"), ("c", 0.5, "z")], "item string, v double, tag string"
    )
    from reviewlens.operators.views import report_view

    got = [tuple(r) for r in report_view(rows, "item", ["v"], attrs=["tag"]).orderBy("sort_position").collect()]
    assert got == [("b", 5.0, 1, "y", 1), ("a", 3.0, 2, "x", 2), ("c", 0.5, 1, "z", 3)]
    mixed = spark.createDataFrame([("a", 1.0, "x"), ("a", 1.0, "w")], "item string, v double, tag string")
    assert report_view(mixed, "item", ["v"], attrs=["tag"]).first().attr_tag is None
    assert [r.item for r in report_view(rows, "item", ["v"], between=(1.0, 4.0)).collect()] == ["a"]
