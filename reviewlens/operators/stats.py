"""Review-level features, correlation matrices and binned distributions.

Correlations take two aggregation passes (means, then centered sums of
squares and cross products for every column pair), combined map-side. Spearman ranks come from the table of
distinct values per feature with counts; a global running total over it
(range-partitioned, never a single-task window) gives each value its average
rank, which is joined back to the rows (broadcast when the distinct table is
checked to be small, else a skew-safe shuffle join). Five of the nine features
depend on the product alone. These are ranked on the product table, each
product weighing as many rows as it has reviews, and reach the reviews in one join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import is_small, lookup_join
from reviewlens.operators.ordering import with_running_total
from reviewlens.operators.parallel import spread
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.rankings import product_review_stats

FEATURES = [
    "overall",
    "unixReviewTime",
    "helpful_rate",
    "helpful_pos",
    "price",
    "sales_rank",
    "brand_cat",
    "reviews_count_product",
    "overall_mean_product",
]

REVIEW_FEATURES, PRODUCT_FEATURES = FEATURES[:4], FEATURES[4:]

# The feature pairs whose single correlations the analysis reports.
DEFAULT_PAIRS = [
    ("price", "overall_mean_product"),
    ("brand_cat", "overall_mean_product"),
    ("helpful_rate", "overall"),
    ("unixReviewTime", "helpful_rate"),
    ("unixReviewTime", "overall"),
    ("sales_rank", "overall"),
    ("reviews_count_product", "sales_rank"),
    ("sales_rank", "price"),
]

PEARSON = "pearson"
SPEARMAN = "spearman"


def product_measures(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``asin`` and the features that depend on the product alone, for reviewed products of the catalogue."""
    stats = product_review_stats(reviews).select(
        "asin",
        "reviews_count_product",
        (F.col("overall_sum") / F.col("reviews_count_product")).alias("overall_mean_product"),
    )
    return catalogue.select("asin", "price", "sales_rank", "brand_cat").join(stats, "asin")


def _with_products(reviews: DataFrame, products: DataFrame, counts: DataFrame) -> DataFrame:
    """Reviews of the given products with their features; ``counts`` has ``asin`` and ``rows``. Hot products are split over salts."""
    rows = spread(prepare_reviews(reviews).select("asin", *REVIEW_FEATURES))
    return lookup_join(rows, products, "asin", counts=counts, count_col="rows").select(*FEATURES)


def join_measures(reviews: DataFrame, measures: DataFrame) -> DataFrame:
    """The nine features of every review, from stored ``product_measures``."""
    return _with_products(reviews, measures, measures.select("asin", F.col("reviews_count_product").alias("rows")))


def review_features(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per review of a catalogue product with the nine numeric features."""
    return join_measures(reviews, product_measures(reviews, catalogue))


def feature_ranks(reviews: DataFrame, measures: DataFrame) -> DataFrame:
    """The ranks of all nine features over the reviews, those of ``product_measures`` taken at product level."""
    weighed = measures.withColumn("rows", F.col("reviews_count_product"))
    ranks = average_ranks(weighed, PRODUCT_FEATURES, "rows", ["asin", "rows"]).checkpoint()
    rows = _with_products(reviews, ranks.drop("rows"), ranks.select("asin", "rows"))
    return average_ranks(rows, REVIEW_FEATURES, keep=PRODUCT_FEATURES).select(*FEATURES)


def _moments(df: DataFrame, cols: list[str]) -> dict:
    """Centered sums of squares and cross products of ``cols``, by the two-pass method.

    The first pass takes the means; the second sums products of deviations
    from them, which keeps large-valued columns (epoch seconds) accurate.
    Both passes are plain sums, combined map-side.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    first = [g(f"x{i}").alias(f"{n}{i}") for i in range(len(cols)) for n, g in (("m", F.avg), ("lo", F.min), ("hi", F.max))]
    means = values.agg(*first).first().asDict()
    dev = [F.col(f"x{i}") - F.lit(means[f"m{i}"]) for i in range(len(cols))]
    sums = [F.sum(dev[i] * dev[i]).alias(f"v{i}") for i in range(len(cols))]
    sums += [F.sum(dev[i] * dev[j]).alias(f"c{i}_{j}") for i, j in combinations(range(len(cols)), 2)]
    found = values.agg(*sums).first().asDict()
    # The mean of equal values can be off by a rounding error: they have no variance all the same.
    return found | {f"v{i}": 0.0 for i in range(len(cols)) if means[f"lo{i}"] == means[f"hi{i}"]}


def correlation_rows(df: DataFrame, cols: list[str], pairs: list[tuple[str, str]] | None = None) -> list[tuple[str, str, float | None]]:
    """Pearson coefficients (null when either column is constant) for ``pairs``, default all ordered pairs."""
    m = _moments(df, cols)
    index = {c: i for i, c in enumerate(cols)}

    def corr(a: str, b: str) -> float | None:
        i, j = index[a], index[b]
        vi, vj = m[f"v{i}"], m[f"v{j}"]
        if not vi or not vj:
            return None
        if i == j:
            return 1.0
        cov = m[f"c{min(i, j)}_{max(i, j)}"]
        return max(-1.0, min(1.0, cov / (vi * vj) ** 0.5))

    pairs = pairs if pairs is not None else [(a, b) for a in cols for b in cols]
    return [(a, b, corr(a, b)) for a, b in pairs]


def average_ranks(df: DataFrame, cols: list[str], weight: str | None = None, keep: list[str] | tuple = ()) -> DataFrame:
    """Replace each column by its rank over all rows, tied values sharing their average rank.

    A row counts as ``weight`` equal rows. The columns in ``keep`` stay as they are, and others go.
    """
    rows = F.col(weight) if weight else F.lit(1).cast("long")
    total = df.agg(F.sum(rows)).first()[0] or 0
    long = df.select(
        rows.alias("w"), F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])).alias("p")
    ).select("w", "p.f", "p.v")
    counts = long.groupBy("f", "v").agg(F.sum("w").alias("cnt"))
    ranked = with_running_total(counts, ["f", "v"], "cnt", "before").select(
        "f", "v", "cnt", (F.col("before") - F.col("f") * F.lit(total) + (F.col("cnt") + 1) / 2.0).alias("rank")
    ).checkpoint()
    out = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    all_small = is_small(ranked)
    for i, c in enumerate(cols):
        table = ranked.filter(F.col("f") == i).select(F.col("v").alias(c), F.col("rank").alias(f"_r{i}"), "cnt")
        sizes = table.select(c, "cnt")
        out = out.join(F.broadcast(table.drop("cnt")), c) if all_small else lookup_join(out, table.drop("cnt"), c, "inner", counts=sizes, count_col="cnt")
    return out.select(*keep, *[F.col(f"_r{i}").alias(c) for i, c in enumerate(cols)])


def correlation_matrix(features: DataFrame, method: str = PEARSON, cols: list[str] = FEATURES) -> DataFrame:
    """Long-format matrix (method, col_a, col_b, corr) over every ordered pair of ``cols``."""
    data = average_ranks(features, cols) if method == SPEARMAN else features
    rows = [(method, a, b, c) for a, b, c in correlation_rows(data, cols)]
    return features.sparkSession.createDataFrame(rows, "method string, col_a string, col_b string, corr double")


def _bounds(features: DataFrame, cols: list[str]) -> dict:
    aggs = [F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)]
    aggs += [F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]
    return features.agg(*aggs).first().asDict()


def _bin(c: str, lo: float | None, hi: float | None, bins: int):
    if lo is None or lo == hi:
        return F.lit(1)
    raw = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo))
    return F.least(raw, F.lit(bins)).cast("int")


def binned(features: DataFrame, cols: list[str], bins: int = 10) -> tuple[DataFrame, dict]:
    """Each column replaced by its equal-width bin 1..bins between its min and max."""
    b = _bounds(features, cols)
    return features.select(*[_bin(c, b[f"lo{i}"], b[f"hi{i}"], bins).alias(c) for i, c in enumerate(cols)]), b


def feature_histograms(features: DataFrame, cols: list[str] = FEATURES, bins: int = 10) -> DataFrame:
    """(feature, bin, lower, upper, row_count) for every feature and bin, empty bins included."""
    spark = features.sparkSession
    binned_rows, b = binned(features, cols, bins)
    long = binned_rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in cols])).alias("p")
    ).select("p.feature", "p.bin")
    counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid_rows = []
    for i, c in enumerate(cols):
        lo, hi = b[f"lo{i}"], b[f"hi{i}"]
        for k in range(1, bins + 1):
            lower = None if lo is None else lo + (k - 1) * (hi - lo) / bins
            upper = None if lo is None else lo + k * (hi - lo) / bins
            grid_rows.append((c, k, lower, upper))
    grid = spark.createDataFrame(grid_rows, "feature string, bin int, lower double, upper double")
    return grid.join(F.broadcast(counts), ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def feature_pair_bins(features: DataFrame, cols: list[str] = FEATURES, bins: int = 10) -> DataFrame:
    """(col_a, col_b, bin_a, bin_b, row_count) for every unordered pair and non-empty cell.

    Rows are first counted per combination of all bins, then each combination
    is spread over the pairs, so the pair explosion runs on the reduced table.
    """
    binned_rows, _ = binned(features, cols, bins)
    cells = binned_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
            for a, b in combinations(cols, 2)
        ]
    )
    spread = cells.select(F.explode(pairs).alias("p"), "n").select("p.*", "n")
    return spread.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.sum("n").alias("row_count"))
