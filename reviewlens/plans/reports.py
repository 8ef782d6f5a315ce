"""Publishing jobs: the ten ranking reports as CSV files, and the dashboard views over them."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewlens.operators import prepare, rankings
from reviewlens.operators.views import report_view
from reviewlens.operators.prepare import DROP, IMPUTE
from reviewlens.plans import delivery
from reviewlens.plans.rankings import MOST_REVIEWED_BRANDS_DROP_SQL
from reviewlens.session import job_dir
from reviewlens.sources import reports, stored, tables

# Concurrent Spark jobs writing reports.
REPORT_WRITERS = 4

# Report name and its ranking, in publishing order.
REPORTS = [
    ("df_1", "most_reviewed_products"),
    ("df_2", "most_active_reviewers"),
    ("df_3", "most_reviewed_brands"),
    ("df_4", "priciest_brands"),
    ("df_5", "best_rated_products"),
    ("df_6", "best_rated_brands"),
    ("df_7", "most_helpful_reviewers"),
    ("df_8", "least_helpful_reviewers"),
    ("df_9", "best_selling_products"),
    ("df_10", "best_selling_brands"),
]


def _ranking_frames(product_stats: DataFrame, reviewer_stats: DataFrame, catalogue: DataFrame, missing: str) -> dict:
    """The ten rankings as lazy frames over shared, persisted aggregates."""
    return {
        "most_reviewed_products": lambda: rankings.top_products_by_reviews(product_stats),
        "most_active_reviewers": lambda: rankings.top_reviewers_by_reviews(reviewer_stats),
        "most_reviewed_brands": lambda: rankings.most_reviewed_brands(product_stats, catalogue, missing=missing),
        "priciest_brands": lambda: rankings.priciest_brands(product_stats, catalogue, missing=missing),
        "best_rated_products": lambda: rankings.best_rated_products(product_stats, missing=missing),
        "best_rated_brands": lambda: rankings.best_rated_brands(product_stats, catalogue, missing=missing),
        "most_helpful_reviewers": lambda: rankings.helpful_ranking(reviewer_stats, descending=True),
        "least_helpful_reviewers": lambda: rankings.helpful_ranking(reviewer_stats, descending=False),
        "best_selling_products": lambda: rankings.best_selling_products(catalogue, missing=missing),
        "best_selling_brands": lambda: rankings.best_selling_brands(catalogue, missing=missing),
    }


def _long_rows(report: str, df: DataFrame) -> DataFrame:
    """(report, position, item, value_1, value_2) of a published report, in file order."""
    cols = df.columns
    numbered = df.withColumn("_seq", F.monotonically_increasing_id())
    return numbered.select(
        F.lit(report).alias("report"),
        F.row_number().over(Window.orderBy("_seq")).cast("int").alias("position"),
        F.col(cols[0]).cast("string").alias("item"),
        F.col(cols[1]).cast("double").alias("value_1"),
        (F.col(cols[2]).cast("double") if len(cols) > 2 else F.lit(None).cast("double")).alias("value_2"),
    )


def publish_rankings(reviews: DataFrame, meta: DataFrame, out_dir: str, missing: str = IMPUTE) -> DataFrame:
    """Write the ten rankings of these tables as files ``df_1.csv`` .. ``df_10.csv`` and return them in long form.

    The inputs (the prepared catalogue and the per-product and per-reviewer
    review measures) are computed once and persisted for all ten; no
    review-level rows are cached. The reports are then written by concurrent
    Spark jobs. A report that is there is kept
    and read back, so a rerun after a stop completes only the missing reports.
    """
    spark = reviews.sparkSession
    digits = 2 if missing == DROP else None
    catalogue = prepare.prepared_catalogue(meta, missing, text=False).persist(StorageLevel.MEMORY_AND_DISK)
    product_stats = rankings.product_review_stats(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    reviewer_stats = rankings.reviewer_helpfulness(reviews, digits).persist(StorageLevel.MEMORY_AND_DISK)
    frames = _ranking_frames(product_stats, reviewer_stats, catalogue, missing)

    def publish(report: str, name: str) -> tuple[str, str, StructType]:
        path = f"{out_dir}/{report}.csv"
        frame = frames[name]()
        if not stored.exists(spark, path):
            reports.write_report_csv(frame, path)
        return report, path, frame.schema

    try:
        for frame in (catalogue, product_stats, reviewer_stats):
            frame.count()
        with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
            written = list(pool.map(lambda item: publish(*item), REPORTS))
    finally:
        for frame in (catalogue, product_stats, reviewer_stats):
            frame.unpersist()
    published = [_long_rows(report, reports.read_report_csv(spark, path, schema)) for report, path, schema in written]
    result = published[0]
    for frame in published[1:]:
        result = result.unionByName(frame)
    return result


def run_rankings(spark: SparkSession, data_dir: str, out_dir: str | None = None, missing: str = IMPUTE) -> DataFrame:
    """Publish the ten rankings of a data folder as CSV reports and return them in long form."""
    out = out_dir or job_dir(spark, f"run_rankings_{missing}", data_dir)
    return publish_rankings(tables.reviews(spark, data_dir), tables.meta(spark, data_dir), out, missing)


def run_rankings_drop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten rankings under the drop policy, published as CSV reports, with the run's elapsed time.

    The timed run ends when the ten reports and their combined long table are
    written; the elapsed seconds are written beside them.
    """
    out = out_dir or job_dir(spark, "run_rankings_drop", data_dir)
    start = time.perf_counter()
    combined = stored.write_parquet(run_rankings(spark, data_dir, out, DROP), f"{out}/all_reports")
    elapsed = time.perf_counter() - start
    spark.createDataFrame([(elapsed,)], "elapsed_seconds double").coalesce(1).write.mode("overwrite").json(f"{out}/timing")
    return combined


def report_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50) -> DataFrame:
    """Write the first ``k`` rows of the full drop-policy brand ranking as one CSV; read it back typed."""
    out = out_dir or job_dir(spark, "report_csv_round_trip", data_dir)
    stats = rankings.product_review_stats(tables.reviews(spark, data_dir))
    catalogue = prepare.prepared_catalogue(tables.meta(spark, data_dir), DROP, text=False)
    ranking = rankings.most_reviewed_brands(stats, catalogue, k=None, missing=DROP)
    reports.write_report_csv(ranking, f"{out}/report.csv", k)
    schema = StructType([StructField("brand", StringType()), StructField("reviews_count_brand", LongType())])
    return reports.read_report_csv(spark, f"{out}/report.csv", schema)


# Each dashboard worksheet: its title, the report it reads, and the measure that sorts it, largest first or not.
WORKSHEETS = [
    ("Most reviewed products", "df_1", "value_1", True),
    ("Most active reviewers", "df_2", "value_1", True),
    ("Most reviewed brands", "df_3", "value_1", True),
    ("Priciest brands", "df_4", "value_1", True),
    ("Best rated products", "df_5", "value_2", True),
    ("Best rated brands", "df_6", "value_1", True),
    ("Most helpful reviewers", "df_7", "value_2", True),
    ("Least helpful reviewers", "df_8", "value_1", False),
    ("Best selling products", "df_9", "value_1", False),
    ("Best selling brands", "df_10", "value_1", False),
]


def report_views(spark: SparkSession, data_dir: str, between: tuple[float, float] | None = None) -> DataFrame:
    """The worksheets over the published reports: per item the SUM of each measure, the record
    count, ATTR of the report name, an optional range filter on the sum that sorts the sheet, and
    the position in the sheet's own order.

    Each worksheet reads one report (at most 100 rows), so its ordering window is bounded.
    """
    published = run_rankings(spark, data_dir)
    views = []
    for sheet, report, sort, descending in WORKSHEETS:
        rows = published.filter(F.col("report") == report)
        view = report_view(rows, "item", ["value_1", "value_2"], attrs=["report"], sort=sort, between=between, descending=descending)
        views.append(view.select(F.lit(sheet).alias("worksheet"), "*"))
    result = views[0]
    for v in views[1:]:
        result = result.unionByName(v)
    return result


# The story's pages whose worksheet sorts its report: the measure, and whether the largest comes first.
STORY_ORDER = {
    1: ("value_1", True),
    2: ("value_1", True),
    5: ("value_2", True),
    7: ("value_2", True),
    8: ("value_1", False),
    9: ("value_1", False),
    10: ("value_1", False),
}


def dashboard_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published reports as the ten pages of the dashboard's story, one row per page and item.

    ``position`` is the place in the page's own order, equal values (to 6 decimals) going to the smaller item; it is
    null on unsorted pages. A page has at most 100 rows.
    """
    rows = run_rankings(spark, data_dir).withColumn("page", F.substring("report", 4, 2).cast("int"))
    sort = F.lit(None).cast("double")
    for page, (measure, descending) in STORY_ORDER.items():
        value = F.round(measure, 6)
        sort = F.when(F.col("page") == page, -value if descending else value).otherwise(sort)
    place = F.row_number().over(Window.partitionBy("page").orderBy("sort", "item"))
    position = F.when(F.col("page").isin(list(STORY_ORDER)), place).cast("int")
    return rows.withColumn("sort", sort).select("page", position.alias("position"), "item", "value_1", "value_2")


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the rankings again after merging review versions and a catalogue delivery; show how each entry moved.

    One row per report and item of its old or new version, with its places and values in both. The merged reviews, the
    new catalogue, and both versions of the reports are stored in ``out_dir``; a rerun on the same folder after a stop
    keeps what was finished and gives the same result.
    """
    out = out_dir or job_dir(spark, "refresh_reports", data_dir)
    old = run_rankings(spark, data_dir, f"{out}/old_reports")
    merged = {
        "reviews": lambda: delivery.upsert_review_versions(spark, data_dir, f"{out}/review_versions"),
        "meta": lambda: delivery.apply_catalogue_delivery(spark, data_dir, f"{out}/catalogue_delivery"),
    }
    for name, merge in merged.items():
        if not stored.committed(spark, tables.table_path(out, name)):
            stored.write_parquet(merge(), tables.table_path(out, name))
    new = run_rankings(spark, out, f"{out}/new_reports")
    side = lambda df, age: df.select("report", "item", *(F.col(c).alias(f"{age}_{c}") for c in ("position", "value_1", "value_2")))
    moved = side(old, "old").join(side(new, "new"), ["report", "item"], "full")
    return moved.select("report", "item", *(f"{age}_{c}" for c in ("position", "value_1", "value_2") for age in ("old", "new")))


# Oracle SQL (DuckDB dialect): the round trip returns the first 50 rows of
# the drop-policy brand ranking unchanged.
REPORT_CSV_ROUND_TRIP_SQL = MOST_REVIEWED_BRANDS_DROP_SQL
