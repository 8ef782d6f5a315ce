"""Text cleaning and tokenising expressions.

Cleaning deletes markup tags, then ASCII punctuation, then splits on runs of
Unicode white space. Nothing is lower-cased, stemmed or entity-decoded:
``&amp;`` gives ``amp``, ``don't`` gives ``dont`` and ``x<br>y`` gives ``xy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', then at least one character other than '<', up to the first '>'.
MARKUP_PATTERN = r"<[^<]+?>"
# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as ranges.
PUNCTUATION_PATTERN = r"[!-/:-@\[-`{-~]"
# Runs of Unicode white space, with the ASCII separators U+001C to U+001F.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Words dropped from mined text besides the stop-word table: the words of the
# catalogue placeholders 'No Brand' and 'No Description'.
EXTRA_STOP_WORDS = ["No", "Brand", "Description"]

# Part-of-speech tags kept by the keyword miners.
NOUN_TAGS = ["NN", "NNS", "NNP", "NNPS"]
NOUN_ADJECTIVE_TAGS = ["NN", "NNS", "JJ", "JJS", "JJR"]
# Tag of a token the lexicon does not know.
DEFAULT_TAG = "NN"


def join_text(*cols: str | Column) -> Column:
    """Join texts with one space, a null part read as ''."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.concat_ws(" ", *parts)


def strip_markup(c: Column) -> Column:
    """Delete markup tags, leaving no space: ``x<br>y`` becomes ``xy``."""
    return F.regexp_replace(c, MARKUP_PATTERN, "")


def strip_punctuation(c: Column) -> Column:
    """Delete the 32 ASCII punctuation characters; other marks stay."""
    return F.regexp_replace(c, PUNCTUATION_PATTERN, "")


def tokenize(c: Column) -> Column:
    """Split on white-space runs, dropping the empty tokens at either end."""
    return F.array_remove(F.split(c, WHITESPACE_PATTERN), "")


def clean_tokens(text: Column) -> Column:
    """Markup and punctuation removed, then split into tokens."""
    return tokenize(strip_punctuation(strip_markup(text)))


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Remove every token equal (case-sensitively) to one of ``words``, keeping repeats of others.

    The words are grouped by length, so each token is compared only with the
    words of its own length.
    """
    if not words:
        return tokens
    longest = max(len(w) for w in words)
    by_length = F.array(
        *[F.array(*[F.lit(w) for w in words if len(w) == n]).cast("array<string>") for n in range(1, longest + 1)]
    )
    return F.filter(tokens, lambda t: ~F.coalesce(F.array_contains(F.get(by_length, F.length(t) - 1), t), F.lit(False)))


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens, in order; empty when fewer than ``n`` tokens."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - n + 1), lambda i: F.slice(tokens, i, n)),
    ).otherwise(F.array().cast("array<array<string>>"))
