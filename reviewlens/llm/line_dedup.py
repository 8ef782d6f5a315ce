"""Removal of lines that appear on many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import let, row_key, stored, text_of

MIN_SITES = 4  # a line on at least so many sites is boilerplate
SKETCH_BITS = 10  # registers of a sketch: 2 ** SKETCH_BITS, for a standard error of 3.3 %
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # estimates this near to the threshold are counted exactly


def _line_key(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """Non-blank lines with their place; white space at a line's ends does not count."""
    texts = docs.select(row_key(F.col(id_col), text_of(text_col)).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.posexplode(F.split(text_of(text_col), "\n")).alias("at", "line"))
    trimmed = texts.withColumn("body", F.trim(F.regexp_replace("line", r"[\x09-\x0D]", " "))).where("body <> ''")
    return trimmed.select("id", "site", "at", _line_key(F.col("body")).alias("key"), (F.length("line") + 1).alias("n_points"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``key``, ``first_id`` and ``sites`` of the lines found on at least ``min_sites`` sites.

    ``lines`` has ``key``, ``site`` and ``id``. A line can't be on more sites than it has occurrences, so only lines
    with enough of them get a sketch. Occurrences are first reduced to one row per line and site, so a very common line
    doesn't fill one task. Estimates near the threshold are replaced by exact counts.
    """
    often = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("key")
    rows = lines.groupBy("key", "site").agg(F.min("id").alias("id")).join(often, "key", "left_semi")
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = rows.groupBy("key").agg(sketch.alias("estimate"), F.min("id").alias("first_id"))
    spread = stored(spread.where(F.col("estimate") >= min_sites * (1 - MARGIN) - 1), "line_spread")
    near = spread.where(F.col("estimate") <= min_sites * (1 + MARGIN) + 1).select("key")
    exact = rows.join(near, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("exact"))
    counted = spread.join(exact, "key", "left").withColumn("sites", F.coalesce("exact", "estimate"))
    return counted.where(F.col("sites") >= min_sites).select("key", "first_id", "sites")


def _first_of_groups(lines: DataFrame) -> DataFrame:
    """Each line once per group, with the site of the group's first document that has it."""
    first = F.min(F.struct("id", "site"))["site"].alias("site")
    return lines.groupBy("key", F.col("group").alias("id")).agg(first)


def remove_boilerplate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    min_sites: int = MIN_SITES, groups: DataFrame | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, but for the document with the smallest id that has them.

    Returns the input's rows and columns with the text changed, and the added columns ``n_lines_removed`` and
    ``n_points_removed`` (existing columns of these names are replaced). A document of such lines alone is
    left without text. Blank lines stay, null texts stay null, and a null site is a site of its own. Rows that share an
    id lose the same lines, by their places; make ids unique first if their texts differ. Rows without an id come last
    and count as one if their texts are equal.

    ``groups`` names copies, with the columns that ``near_duplicates`` returns. A group then counts as one document on
    one site, so that copies don't make their own lines boilerplate, and its members keep or lose the same lines.
    """
    docs = docs.drop("n_lines_removed", "n_points_removed")
    lines, owner = _lines(docs, id_col, text_col, site_col), "id"
    if groups is not None:
        named = lambda c: row_key(F.col(c), F.lit(""))
        members = groups.where("not kept").select(named(id_col).alias("id"), named("component_id").alias("group")).distinct()
        lines, owner = lines.join(members, "id", "left").withColumn("group", F.coalesce("group", "id")), "group"
    lines = stored(lines, "corpus_lines")
    wide = stored(widespread_lines(lines if groups is None else stored(_first_of_groups(lines), "group_lines"), min_sites), "widespread_lines")
    gone = lines.join(wide, "key").where(F.col(owner) != F.col("first_id"))
    cuts = gone.groupBy("id").agg(F.collect_set("at").alias("cut"), F.sum("n_points").alias("points"))
    joined = docs.select(row_key(F.col(id_col), text_of(text_col)).alias("id"), F.struct("*").alias("row")).join(cuts, "id", "left")
    old = F.col("row")[text_col]
    left = lambda parts: F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "cut"), lambda i: F.get(parts, i))
    text = F.when(F.col("cut").isNotNull(), F.array_join(let(F.split(old, "\n"), left), "\n")).otherwise(old)
    columns = [(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    count = lambda c: F.when(F.col("cut").isNotNull(), c).otherwise(F.lit(0)).cast("long")
    return joined.select(*columns, count(F.size("cut")).alias("n_lines_removed"), count(F.col("points")).alias("n_points_removed"))
