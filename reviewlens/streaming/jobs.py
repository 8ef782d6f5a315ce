"""Streaming jobs over arriving reviews and catalogue deliveries.

Each job runs its stream over everything available (``availableNow``) and
returns the resulting table. Progress and aggregation state live in a
checkpoint under the job's folder; outputs are either a file sink (exactly
once by its own log) or a table to which each micro-batch is added once under
its batch id (the latest row per key wins on read).
Running a job again with the same ``out_dir`` resumes from the checkpoint:
rows already processed are not counted or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import NO_BRAND, helpful_pos
from reviewlens.operators import prepare, versions
from reviewlens.plans.delivery import UPSERT_REVIEW_VERSIONS_SQL, current_reviews
from reviewlens.plans.preparation import PREPARED_CATALOGUE_SQL
from reviewlens.session import job_dir
from reviewlens.sources import literals, stored, tables
from reviewlens.streaming.sources import into_batches, run_available, table_stream


def _catalogue_snapshot(spark: SparkSession, data_dir: str, out: str, columns: list[str]) -> DataFrame:
    """The prepared catalogue columns stored once, so every micro-batch joins the same snapshot."""
    path = f"{out}/catalogue"
    if not stored.committed(spark, path):
        catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text="title" in columns or "description" in columns)
        catalogue.select(*columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def streaming_product_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running review count per product over a review stream."""
    out = out_dir or job_dir(spark, "streaming_product_review_counts", data_dir)
    counts = table_stream(spark, data_dir, "reviews").groupBy("asin").agg(F.count(F.lit(1)).alias("reviews_count_product"))
    writer = counts.writeStream.outputMode("update").foreachBatch(into_batches(f"{out}/counts"))
    run_available(writer, f"{out}/checkpoint", "product_review_counts")
    return stored.current_rows(spark, f"{out}/counts", ["asin"])


def streaming_brand_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running review count and mean rating per known brand over a review stream.

    The stream keeps running totals per product (aggregated before any join,
    so a hot product costs no more than its count); reading joins those
    product-level rows to the catalogue's brands and sums per brand.
    """
    out = out_dir or job_dir(spark, "streaming_brand_ratings", data_dir)
    brands = _catalogue_snapshot(spark, data_dir, out, ["asin", "brand"]).filter(F.col("brand") != F.lit(NO_BRAND))
    sums = table_stream(spark, data_dir, "reviews").groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews_count_product"), F.sum("overall").alias("overall_sum")
    )
    writer = sums.writeStream.outputMode("update").foreachBatch(into_batches(f"{out}/products"))
    run_available(writer, f"{out}/checkpoint", "brand_ratings")
    per_brand = stored.current_rows(spark, f"{out}/products", ["asin"]).join(brands, "asin").groupBy("brand").agg(
        F.sum("reviews_count_product").alias("reviews_count_brand"), F.sum("overall_sum").alias("overall_sum")
    )
    return per_brand.select(
        "brand", "reviews_count_brand", (F.col("overall_sum") / F.col("reviews_count_brand")).alias("overall_mean_brand")
    )


def streaming_complaint_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every helpful negative review of a catalogue product, appended with its title and brand."""
    out = out_dir or job_dir(spark, "streaming_complaint_feed", data_dir)
    products = _catalogue_snapshot(spark, data_dir, out, ["asin", "title", "brand"])
    pos = helpful_pos("helpful")
    feed = (
        table_stream(spark, data_dir, "reviews")
        .filter((F.col("overall") < 3) & (pos > 0))
        .select("reviewerID", "asin", "unixReviewTime", "overall", pos.alias("helpful_pos"))
        .join(products, "asin")
        .select("reviewerID", "asin", "unixReviewTime", "overall", "helpful_pos", "title", "brand")
    )
    run_available(feed.writeStream.format("parquet").option("path", f"{out}/feed").outputMode("append"), f"{out}/checkpoint", "complaint_feed")
    return spark.read.parquet(f"{out}/feed")


def streaming_review_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge streamed review rows into the review table, the newest version per reviewer and product winning."""
    out = out_dir or job_dir(spark, "streaming_review_upsert", data_dir)
    writer = table_stream(spark, data_dir, "reviews").writeStream.foreachBatch(into_batches(f"{out}/reviews", versions.latest_reviews))
    run_available(writer, f"{out}/checkpoint", "review_upsert")
    return current_reviews(spark, f"{out}/reviews")


def streaming_catalogue_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivery lines as files arrive: typed records, JSON lines and a quarantine per micro-batch."""
    out = out_dir or job_dir(spark, "streaming_catalogue_conversion", data_dir)
    parsed = literals.parse_literal_lines(table_stream(spark, data_dir, "catalogue_lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        if stored.committed(spark, f"{out}/parsed/{part}"):
            return
        batch = batch.persist()
        batch.filter(F.col("corrupt_record").isNull()).select("record_json").write.mode("overwrite").text(f"{out}/records_json/{part}")
        batch.filter(F.col("corrupt_record").isNotNull()).select("source_file", "line_no", "corrupt_record").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/{part}")
        batch.drop("record_json").write.mode("overwrite").parquet(f"{out}/parsed/{part}")
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), f"{out}/checkpoint", "catalogue_conversion")
    if not stored.list_names(spark, f"{out}/parsed"):
        return spark.createDataFrame([], parsed.drop("record_json").schema)
    return spark.read.parquet(f"{out}/parsed").drop("batch")


# Window length and allowed lateness of the windowed review counts.
WINDOW = "30 days"
WATERMARK_DELAY = "60 days"


def streaming_windowed_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review counts per product in 30-day event-time windows; rows later than the watermark are dropped."""
    out = out_dir or job_dir(spark, "streaming_windowed_review_counts", data_dir)
    events = table_stream(spark, data_dir, "reviews").select(
        "asin", F.timestamp_seconds("unixReviewTime").alias("review_time")
    )
    counts = (
        events.withWatermark("review_time", WATERMARK_DELAY)
        .groupBy(F.window("review_time", WINDOW).alias("w"), "asin")
        .agg(F.count(F.lit(1)).alias("reviews_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "asin", "reviews_count")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(into_batches(f"{out}/windows"))
    run_available(writer, f"{out}/checkpoint", "windowed_review_counts")
    return stored.current_rows(spark, f"{out}/windows", ["window_start", "asin"])


# Oracle SQL (DuckDB dialect): the final tables equal these batch queries.

STREAMING_PRODUCT_REVIEW_COUNTS_SQL = """
SELECT asin, count(*) AS reviews_count_product FROM reviews GROUP BY asin
"""

STREAMING_BRAND_RATINGS_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT c.brand, count(*) AS reviews_count_brand, avg(r.overall) AS overall_mean_brand
FROM reviews r JOIN catalogue c USING (asin) WHERE c.brand <> 'No Brand' GROUP BY c.brand
"""

STREAMING_COMPLAINT_FEED_SQL = "WITH" + PREPARED_CATALOGUE_SQL + """
SELECT r.reviewerID, r.asin, r.unixReviewTime, r.overall, CAST(coalesce(r.helpful[1], 0) AS BIGINT) AS helpful_pos, c.title, c.brand
FROM reviews r JOIN catalogue c USING (asin) WHERE r.overall < 3 AND coalesce(r.helpful[1], 0) > 0
"""

STREAMING_REVIEW_UPSERT_SQL = UPSERT_REVIEW_VERSIONS_SQL
