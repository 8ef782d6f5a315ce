"""The context-sensitive tagger: lexicon words keep their tags; held-out words beat the noun default."""

import zlib

from pyspark.sql import functions as F

from reviewlens.operators import prepare, tagger, text_mining
from reviewlens.sources import tables


def _held_out(word: str) -> bool:
    return zlib.crc32(word.encode()) % 5 == 0


def test_held_out_words_are_tagged_better_than_the_default(spark, sf_dir):
    lexicon = tables.lexicon(spark, sf_dir)
    lex = {r.word: r.tag for r in lexicon.collect()}
    held = {w for w in lex if _held_out(w)}
    training_lexicon = lexicon.filter(~F.col("word").isin(sorted(held)))
    stops = tables.stop_words(spark, sf_dir)
    tokens = text_mining.review_tokens(tables.reviews(spark, sf_dir), stops).unionByName(
        text_mining.catalogue_tokens(prepare.prepare_catalogue(tables.meta(spark, sf_dir)), stops).select(
            F.lit(None).cast("string").alias("reviewerID"), "asin", F.lit(None).cast("bigint").alias("unixReviewTime"), "tokens"
        )
    )
    tagged = tagger.lexicon_tagged(tokens, training_lexicon, ["reviewerID", "asin", "unixReviewTime"]).checkpoint()
    model = tagger.train_tagger(tagged)
    rows = tagger.tag_with_model(tagged, model, ["asin"]).filter(F.col("token").isin(sorted(held))).collect()
    assert rows
    accuracy = sum(r.tag == lex[r.token] for r in rows) / len(rows)
    baseline = sum(lex[r.token] == "NN" for r in rows) / len(rows)
    assert accuracy > baseline + 0.1, (accuracy, baseline)
    known = tagger.tag_with_model(tagged, model, ["asin"]).filter(~F.col("token").isin(sorted(held))).limit(2000).collect()
    assert all(r.tag == lex[r.token] for r in known if r.token in lex)


def test_decode_keeps_lexicon_tags_and_orders_positions(spark):
    rows = spark.createDataFrame([("p", ["tents", "folded", "zorbix", "quickly"])], "asin string, tokens array<string>")
    lexicon = spark.createDataFrame([("tents", "NNS"), ("folded", "VBD"), ("quickly", "RB")], "word string, tag string")
    tagged = tagger.lexicon_tagged(rows, lexicon, ["asin"])
    model = tagger.train_tagger(tagged)
    out = tagger.tag_with_model(tagged, model, ["asin"]).orderBy("position").collect()
    assert [(r.position, r.token) for r in out] == [(0, "tents"), (1, "folded"), (2, "zorbix"), (3, "quickly")]
    assert [out[0].tag, out[1].tag, out[3].tag] == ["NNS", "VBD", "RB"]
