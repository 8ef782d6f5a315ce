"""Secrets in texts: known forms, and strings whose characters look random."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.native import let, text_of

# Known forms in the order in which spans at one place are listed: pattern, group that holds the secret, its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
CHUNK = 128  # finds whose sizes are summed at a time
WINDOW = 20  # characters whose entropy is taken at a time
# Strings of letters and digits mixed, long enough for one window.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes, narrowest first, with the bits per character from which a window counts as random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
# Strings that look random but are public by their nature: UUIDs, runs of the alphabet, paths and slugs of plain words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"^[/_=+-]*+(?:[A-Za-z]++|[0-9]{1,8}+)(?:[/_=+-]++(?:[A-Za-z]++|[0-9]{1,8}+))*+[/_=+-]*+$",  # possessive, as recursion would end the process on long ones
)


def _starts(sizes: Column) -> Column:
    """The sum of the sizes before each one. Sums of whole chunks come first, so that long lists don't take square time."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda s, x: s + x)
    chunk = lambda i: F.slice(sizes, i * CHUNK + 1, CHUNK)
    chunks = F.sequence(F.lit(0), F.floor(F.size(sizes) / CHUNK).cast("int"))
    before = F.aggregate(chunks, F.array(F.lit(0)), lambda done, i: F.concat(done, F.array(F.element_at(done, -1) + total(chunk(i)))))
    place = lambda x, i: F.get(x, F.floor(i / CHUNK).cast("int"))
    return let(before, lambda b: F.transform(sizes, lambda _, i: place(b, i) + total(F.slice(sizes, i - i % CHUNK + 1, i % CHUNK))))


def _spans(text: Column, kind: str, pattern: str, wanted) -> Column:
    """Matches as structs (start, rank, kind, end, body). The texts between the matches give their places."""
    rank = [*FORMS, "entropy"].index(kind)

    def place(found: Column) -> Column:
        def span(x: Column, at: Column) -> Column:
            start = at + F.length(x["before"])
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + F.length(x["body"])).alias("end"), x["body"].alias("body"))

        parts = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("before"), found.alias("body"))
        sizes = lambda p: F.transform(p, lambda x: F.length(x["before"]) + F.length(x["body"]))
        return let(parts, lambda p: F.zip_with(p, let(sizes(p), _starts), span))

    spans = F.filter(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), wanted)
    return F.when(text.rlike(pattern), spans).otherwise(_none())


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,body:string>>")


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = FORMS[kind]
    if group == 0 and kind == "hex":
        pattern = pattern[:-1] + f"{{{least},}}"  # a run of one class: the short ones can be left out at once
    return _spans(text, kind, pattern, lambda s: F.length(F.regexp_extract(s["body"], pattern, group)) >= least)


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))


def _change(count: Column, window: int) -> Column:
    """What one more of a character adds to the sum of c * log2(c)."""
    return F.element_at(F.array(*(F.lit((c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0)) for c in range(window))), count + 1)


def _count(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def random_part(body: Column, window: int = WINDOW) -> Column:
    """``first`` and ``last`` place where a window of this string is random for its class of characters; null if none.

    The entropy of a window is log2(w) - sum(c * log2(c)) / w over its characters' counts c. From one window to the
    next, only the counts of the character that leaves and of the one that enters change, and the sum with them.
    """
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(body.rlike(pattern), F.lit(bits)).otherwise(least)
    opening = F.substr(body, F.lit(1), F.lit(window))
    start = F.aggregate(
        F.array_distinct(F.split(opening, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", F.lit(0.0)).otherwise(_weight(_count(opening, c)))
    )

    def scan(begin: Column) -> Column:
        hot = begin["sum"] <= begin["most"]
        first, last = F.when(hot, F.lit(0)), F.when(hot, F.lit(0))
        state = F.struct(F.lit(0).alias("at"), begin["sum"].alias("sum"), opening.alias("seen"), first.alias("first"), last.alias("last"))

        def step(s: Column, new: Column) -> Column:  # the window moves by one character
            kept, at = F.substr(s["seen"], F.lit(2), F.lit(window)), s["at"] + 1
            gone, come = _count(kept, F.substr(s["seen"], F.lit(1), F.lit(1))), _count(kept, new)
            total = s["sum"] - _change(gone, window) + _change(come, window)
            now = total <= begin["most"]
            return F.struct(
                at.alias("at"), total.alias("sum"), F.concat(kept, new).alias("seen"), F.coalesce(s["first"], F.when(now, at)).alias("first"),
                F.when(now, at).otherwise(s["last"]).alias("last"),
            )

        rest = F.split(F.substr(body, F.lit(window + 1), F.length(body)), "")
        return F.aggregate(
            F.filter(rest, lambda c: c != ""), state, step,
            lambda s: F.when(s["first"].isNotNull(), F.struct(s["first"].alias("first"), (s["last"] + window).alias("last"))),
        )

    most = window * (F.log2(F.lit(float(window))) - least) + 1e-9
    return let(F.struct(start.alias("sum"), most.alias("most")), scan)


def _random(text: Column) -> Column:
    """Candidates with a random window, cut to the part that such windows cover."""
    allowed = lambda s: ~F.lit(False) if not ALLOWED else ~s["body"].rlike("|".join(f"(?:{p})" for p in ALLOWED))
    found = _spans(text, "entropy", CANDIDATE, allowed)
    part = lambda s: let(random_part(s["body"]), lambda r: F.when(r.isNotNull(), F.struct((s["start"] + r["first"]).alias("start"), s["rank"], s["kind"], (s["start"] + r["last"]).alias("end"), s["body"])))
    return F.filter(F.transform(found, part), lambda s: s.isNotNull())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of secrets in each text.

    Returns per row: the id column; ``n_assign``, ``n_access``, ``n_hex`` and ``n_entropy``; ``known`` and ``spans``,
    the places of known forms and of all finds as kind:start:end, comma-joined by start and then in the order assign,
    access, hex, entropy. Places count code points; the end is exclusive. Random strings inside a known form are not
    listed again, and those on the allow list are left out; known forms always stay. Null and empty texts have no
    secrets. Other columns are ignored, and repeated rows are each reported.
    """
    text = text_of(text_col)
    sorted_by_place = F.array_sort(F.concat(*(_known(text, kind) for kind in FORMS)))
    rows = docs.select(F.col(id_col), F.struct(sorted_by_place.alias("known"), _random(text).alias("random")).alias("found"))

    def parts(f: Column) -> Column:
        fresh = F.filter(f["random"], lambda r: ~F.exists(f["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
        return F.struct(f["known"].alias("known"), fresh.alias("random"))

    rows = rows.select(id_col, let(F.col("found"), parts).alias("f"))
    count = lambda kind: F.size(F.filter("f.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        id_col,
        *(count(kind) for kind in FORMS),
        F.size("f.random").cast("long").alias("n_entropy"),
        _listed(F.col("f.known")).alias("known"),
        _listed(F.array_sort(F.concat("f.known", "f.random"))).alias("spans"),
    )
