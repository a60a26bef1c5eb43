"""Secrets in texts, by pattern and by the entropy of a sliding window.

Everything is a Spark SQL expression over the text. The pieces between the matches of a
pattern give their places. Other strings that could be keys are read with a window of
fixed width; its character counts change by one character leaving and one entering, and
so does the sum from which the entropy follows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that is measured, and its least length in characters.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Characters of the window.
WINDOW = 20
#: Strings that could be keys, by character class: pattern of the whole string, and the
#: bits per character that some window of it has to reach.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"^[A-Za-z0-9+/=_-]+$", 3.9))
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
#: Strings that are never keys: UUIDs, dates and times, names joined by dashes or slashes.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9T:/_+-]+$", r"^[A-Za-z]*([/_=+-]+([A-Za-z]+|[0-9]{1,8}))+[/_=+-]*$")


def _places(text: Column, pattern: str, group: int) -> Column:
    """array<struct<start, end, found>> of the matches of ``pattern``; places in characters, ends exclusive."""
    # Of k matches, text i ends where match i begins.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, match: F.struct(F.length(before).alias("before"), F.length(match).alias("size")))
    parts = F.zip_with(parts, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda part, found: F.struct(part["before"].alias("before"), part["size"].alias("size"), found.alias("found")))
    empty = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")
    parts = F.filter(parts, lambda part: part["size"].isNotNull())
    # Lists grow by copying, so places are counted in about sqrt(k) runs of sqrt(k) matches.
    run = F.ceil(F.sqrt(F.size(parts))).cast("int")
    runs = _given(F.struct(parts.alias("parts"), run.alias("run")), lambda all_: F.transform(
        F.sequence(F.lit(0), all_["run"] - 1), lambda k: F.slice(all_["parts"], k * all_["run"] + 1, all_["run"])))
    long = F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda n, part: n + part["before"] + part["size"]))
    starts = F.aggregate(long, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def follow(done: Column, part: Column) -> Column:
        start = done["at"] + part["before"]
        end = start + part["size"]
        return F.struct(end.alias("at"), F.concat(done["list"], F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("list"))

    found = F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(starts) - 1), lambda r, start: F.aggregate(
        r, F.struct(start.alias("at"), empty.alias("list")), follow, lambda done: done["list"])))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def peak_entropy(word: Column, width: int = WINDOW, enough: Column | float = 99.0) -> Column:
    """The highest entropy, in bits per character, of any ``width`` characters in a row of an ASCII string.

    Counting stops at the first window that has ``enough``, whose entropy is returned then.
    """
    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        come, go = step["come"], step["go"]
        n_come, n_go = F.element_at(state["counts"], come), F.element_at(state["counts"], F.coalesce(go, F.lit(1)))
        gone = F.when(go.isNull(), 0.0).otherwise(part(n_go - 1) - part(n_go))
        total = state["total"] + F.when(come.eqNullSafe(go), 0.0).otherwise(part(n_come + 1) - part(n_come) + gone)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == come - 1, 1).otherwise(0) - F.when(k == go - 1, 1).otherwise(0))
        moved = F.struct(F.when(come.eqNullSafe(go), state["counts"]).otherwise(counts).alias("counts"), total.alias("total"), (state["read"] + 1).alias("read"),
                         F.when(state["read"] + 1 >= width, F.least(state["low"], total)).otherwise(state["low"]).alias("low"), state["stop"].alias("stop"))
        return F.when(state["low"] <= state["stop"], state).otherwise(moved)

    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) + 1)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(None).cast("int"), width), codes), F.lit(1), F.size(codes))
    steps = F.zip_with(codes, leaving, lambda come, go: F.struct(come.alias("come"), go.alias("go")))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("read"), F.lit(1e9).alias("low"),
                     ((F.log2(F.lit(width)) - enough) * width + 1e-9).alias("stop"))
    return F.aggregate(steps, start, slide, lambda state: F.log2(F.lit(width)) - state["low"] / width)


def _could_be_key(word: Column) -> Column:
    mixed = word.rlike("[0-9]") & word.rlike("[A-Za-z]")
    for pattern in ALLOWED:
        mixed &= ~word.rlike(pattern)
    level = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        level = F.when(word.rlike(pattern), bits).otherwise(level)
    # A window of few different characters can't reach the level, however long the string is.
    varied = F.log2(F.size(F.array_distinct(F.split(word, "")))) >= level
    return F.when(mixed & varied, peak_entropy(word, enough=level) >= level).otherwise(False)


def secret_spans(text: Column) -> Column:
    """array<struct<start, rank, kind, end>> of the secrets in a text, by start and then rank.

    Places count characters; ends are exclusive. Matches of each pattern don't overlap,
    those of different patterns may. Strings of high entropy are added as kind
    ``entropy`` where no pattern matched. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        places = F.filter(_places(text, pattern, group), lambda p: F.length(p["found"]) >= least)
        return F.transform(places, lambda p: _span(p, rank, kind))

    return F.concat(*(spans(rank, *pattern) for rank, pattern in enumerate(PATTERNS)))


def _span(place: Column, rank: int, kind: str) -> Column:
    return F.struct(place["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), place["end"].alias("end"))


def with_secrets(docs: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the secret spans of each text in column ``into``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = docs.withColumn(into, secret_spans(F.col(text_column)))

    def apart(p: Column) -> Column:
        return ~F.exists(F.col(into), lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))

    added = F.transform(F.filter(_places(text, CANDIDATE, 0), lambda p: apart(p) & _could_be_key(p["found"])),
                        lambda p: _span(p, len(PATTERNS), "entropy"))
    return known.withColumn(into, F.array_sort(F.concat(F.col(into), added)))


def without_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret; all other text stays as it is."""
    name = "secret spans"
    text = F.col(text_column)

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, kept).otherwise(done["text"]).alias("text"))

    cleaned = F.aggregate(F.col(name), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                          lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return with_secrets(docs, text_column, name).withColumn(text_column, F.when(F.size(name) > 0, cleaned).otherwise(text)).drop(name)
