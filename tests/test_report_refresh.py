"""The dashboard's story and the refreshed reports, over the published rankings."""
from reviewlens.plans import reports
from reviewlens.sources import tables


def test_story_pages_hold_whole_reports_in_their_own_order(spark, small_dir):
    story = [r.asDict() for r in reports.dashboard_story(spark, small_dir).collect()]
    published = reports.run_rankings(spark, small_dir).collect()
    assert sorted((r["page"], r["item"]) for r in story) == sorted((int(r["report"][3:]), r["item"]) for r in published)
    for page in range(1, 11):
        rows = [r for r in story if r["page"] == page]
        if page not in reports.STORY_ORDER:
            assert all(r["position"] is None for r in rows)
            continue
        measure, descending = reports.STORY_ORDER[page]
        rows.sort(key=lambda r: (round(r[measure], 6) * (-1 if descending else 1), r["item"]))
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
