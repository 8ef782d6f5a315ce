"""Training of the part-of-speech tagger on the tagged corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import context_tagger
from reviewlens.session import job_dir
from reviewlens.sources import stored, tables

FOLDS = 5


def _corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable sentences with their fold, and those whose tokens and tags differ in number or hold a null."""
    corpus = tables.read_table(spark, data_dir, "tagged_sentences")
    whole = lambda c: ~F.exists(c, lambda x: x.isNull())
    usable = F.coalesce((F.size("tokens") == F.size("tags")) & whole("tokens") & whole("tags"), F.lit(False))
    return corpus.where(usable).withColumn("fold", F.pmod("sentence_id", F.lit(FOLDS)).cast("int")), corpus.where(~usable)


def whole_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagger trained on all folds, without those that judge it."""
    sentences, _ = _corpus(spark, data_dir)
    return stored.write_parquet(context_tagger.train_taggers(sentences, 0), job_dir(spark, "pos_tagger", data_dir))


def train_pos_tagger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a tagger, store it, and tag every sentence by one that has not seen its fold.

    ``out_dir`` gets ``taggers`` (fold -1 is the one trained on all folds), ``unusable`` (sentences whose tokens and tags
    differ in number or hold a null), ``tagged`` and ``accuracy`` (over all, unseen and ambiguous words).
    """
    out = out_dir or job_dir(spark, "train_pos_tagger", data_dir)
    sentences, unusable = _corpus(spark, data_dir)
    unusable.write.mode("overwrite").parquet(f"{out}/unusable")
    taggers = stored.write_parquet(context_tagger.train_taggers(sentences, FOLDS), f"{out}/taggers")
    tagged = context_tagger.tag_sentences(sentences, taggers)
    rows = tagged.select("sentence_id", "fold", F.posexplode(F.arrays_zip("tokens", "tags", "predicted")).alias("at", "t"))
    table = stored.write_parquet(
        rows.select("sentence_id", "fold", (F.col("at") + 1).alias("position"), F.col("t.tokens").alias("token"), F.col("t.tags").alias("tag"), F.col("t.predicted").alias("predicted_tag")),
        f"{out}/tagged",
    )
    stored.write_parquet(context_tagger.tagging_accuracy(table), f"{out}/accuracy")
    return table.drop("fold")
