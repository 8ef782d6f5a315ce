"""Statistics jobs over the nine review-level features."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import prepare, stats
from reviewlens.plans.preparation import PREPARED_CATALOGUE_SQL, PREPARED_REVIEWS_SQL
from reviewlens.session import job_dir
from reviewlens.sources import stored, tables


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric features, one row per review of a catalogue product."""
    return stats.join_measures(tables.reviews(spark, data_dir), _stored_measures(spark, data_dir))


def _stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of products, written once: the size check of the join and the join itself both read them."""
    catalogue = prepare.prepare_catalogue(tables.meta(spark, data_dir), text=False)
    return stored.write_parquet(stats.product_measures(tables.reviews(spark, data_dir), catalogue), job_dir(spark, "product_measures", data_dir))


def _stored_features(spark: SparkSession, data_dir: str, measures: DataFrame | None = None) -> DataFrame:
    """The features, written once for jobs that pass over them several times."""
    measures = _stored_measures(spark, data_dir) if measures is None else measures
    return stored.write_parquet(stats.join_measures(tables.reviews(spark, data_dir), measures), job_dir(spark, "review_features", data_dir))


def _spearman(spark: SparkSession, data_dir: str, measures: DataFrame) -> DataFrame:
    ranks = stored.write_parquet(stats.feature_ranks(tables.reviews(spark, data_dir), measures), job_dir(spark, "feature_ranks", data_dir))
    return stats.correlation_matrix(ranks).withColumn("method", F.lit(stats.SPEARMAN))


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the eight feature pairs the analysis asks about."""
    rows = stats.correlation_rows(_stored_features(spark, data_dir), stats.FEATURES, stats.DEFAULT_PAIRS)
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def correlation_matrix_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """9 x 9 Pearson matrix in long format (col_a, col_b, corr)."""
    return stats.correlation_matrix(_stored_features(spark, data_dir), stats.PEARSON).drop("method")


def correlation_matrix_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """9 x 9 Spearman rank-correlation matrix in long format (col_a, col_b, corr)."""
    return _spearman(spark, data_dir, _stored_measures(spark, data_dir)).drop("method")


def correlation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both matrices, over product measures computed once."""
    measures = _stored_measures(spark, data_dir)
    return stats.correlation_matrix(_stored_features(spark, data_dir, measures)).unionByName(_spearman(spark, data_dir, measures))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of each feature (90 rows, empty bins included)."""
    return stats.feature_histograms(_stored_features(spark, data_dir))


def feature_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten bin counts of every feature pair, non-empty cells only."""
    return stats.feature_pair_bins(_stored_features(spark, data_dir))


# Oracle SQL (DuckDB dialect).

REVIEW_FEATURES_FRAGMENT_SQL = PREPARED_CATALOGUE_SQL + "," + PREPARED_REVIEWS_SQL + """,
product_stats AS (SELECT asin, count(*) AS reviews_count_product, avg(overall) AS overall_mean_product FROM reviews GROUP BY asin),
features AS (
  SELECT r.overall, r.unixReviewTime, r.helpful_rate, r.helpful_pos, c.price, c.sales_rank, c.brand_cat,
         s.reviews_count_product, s.overall_mean_product
  FROM prepared_reviews r JOIN catalogue c USING (asin) JOIN product_stats s USING (asin)
)"""

REVIEW_FEATURES_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + """
SELECT * FROM features
"""


def _pearson_sql(pairs: list[tuple[str, str]], source: str = "features") -> str:
    selects = []
    for a, b in pairs:
        if a == b:
            value = f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END"
        else:
            value = (
                f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 "
                f"THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})) END"
            )
        selects.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM {source}")
    return "\nUNION ALL\n".join(selects)


ALL_PAIRS = [(a, b) for a in stats.FEATURES for b in stats.FEATURES]

PAIR_CORRELATIONS_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + "\n" + _pearson_sql(stats.DEFAULT_PAIRS)

CORRELATION_MATRIX_PEARSON_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + "\n" + _pearson_sql(ALL_PAIRS)

# Average ranks: rank() gives the first position of a tie, and a tie of n rows
# spans positions rank .. rank + n - 1.
RANKED_FEATURES_SQL = ",\nranked AS (SELECT " + ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in stats.FEATURES
) + " FROM features)"

CORRELATION_MATRIX_SPEARMAN_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + RANKED_FEATURES_SQL + "\n" + _pearson_sql(ALL_PAIRS, "ranked")

CORRELATION_STUDY_SQL = (
    "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + RANKED_FEATURES_SQL + "\n"
    + "SELECT 'pearson' AS method, * FROM (" + _pearson_sql(ALL_PAIRS) + ")\nUNION ALL\n"
    + "SELECT 'spearman' AS method, * FROM (" + _pearson_sql(ALL_PAIRS, "ranked") + ")"
)

BOUNDS_SQL = ",\nbounds AS (SELECT " + ", ".join(
    f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in stats.FEATURES
) + " FROM features)"


def _bin_sql(c: str) -> str:
    return f"CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE CAST(least(1 + floor(10 * ({c} - lo_{c}) / (hi_{c} - lo_{c})), 10) AS INTEGER) END"


BINNED_SQL = BOUNDS_SQL + ",\nbinned AS (SELECT " + ", ".join(f"{_bin_sql(c)} AS {c}" for c in stats.FEATURES) + " FROM features, bounds)"

FEATURE_HISTOGRAMS_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + BINNED_SQL + ",\ngrid AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(b AS INTEGER) AS bin, lo_{c} + (b - 1) * (hi_{c} - lo_{c}) / 10 AS lower, "
    f"lo_{c} + b * (hi_{c} - lo_{c}) / 10 AS upper FROM bounds, range(1, 11) t(b)"
    for c in stats.FEATURES
) + "),\ncounts AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS bin, count(*) AS n FROM binned GROUP BY {c}" for c in stats.FEATURES
) + """)
SELECT g.feature, g.bin, g.lower, g.upper, coalesce(c.n, 0) AS row_count
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.bin = g.bin
"""

FEATURE_PAIR_BINS_SQL = "WITH" + REVIEW_FEATURES_FRAGMENT_SQL + BINNED_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS bin_a, {b} AS bin_b, count(*) AS row_count FROM binned GROUP BY {a}, {b}"
    for a, b in combinations(stats.FEATURES, 2)
)
