"""Detection and removal of credentials in texts.

Patterns find assignments of passwords and tokens, access key ids and long
hexadecimal keys. Beyond them, every long run of key characters is a candidate:
a window slides over it, and the Shannon entropy of the window's characters is
kept up by adjusting the counts of the character that leaves and the one that
enters. A candidate is a secret if its highest entropy reaches the threshold of
its character class, unless it matches an allow-list of harmless forms or reads like a
file name or path.

Null texts count as empty. Repeated rows give repeated results. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Character classes of candidates with the least entropy (bits a character) of a secret.
CLASSES = ((r"^[0-9A-Fa-f-]+$", 3.2), (r"^[A-Z0-9_-]+$|^[a-z0-9_-]+$", 3.6), (r"", 3.7))
#: Universally unique ids and declared examples.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|changeme",
)
#: File names, paths and the like: nothing but words and numbers between separators.
SEPARATORS, NAME_PART = r"[-_/=+]+", r"^([A-Z]?[a-z]*|[A-Z]*|[0-9]*)$"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and text of each match: the pieces between matches give the positions."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("gap"), found.alias("hit"))
    empty = F.array().cast("array<struct<start:int,stop:int,hit:string>>")
    grown = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + F.char_length(s["gap"]) + F.char_length(s["hit"])).alias("at"),
            F.array_append(a["spans"], F.struct(
                (a["at"] + F.char_length(s["gap"])).alias("start"),
                (a["at"] + F.char_length(s["gap"]) + F.char_length(s["hit"])).alias("stop"),
                s["hit"].alias("hit"))).alias("spans")))
    return F.when(text.rlike(pattern), grown["spans"]).otherwise(empty)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` (60 at most)
    characters in a row of an ASCII text.

    A string holds how often each character is in the window, at the place of its code.
    Every step changes the counts of the character that leaves and the one that enters.
    """
    zero = 64  # a count is written as the character with this code plus the count
    weight = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def changed(state: Column, sign: Column, by: int) -> Column:
        code = F.ascii(sign)
        return _let(F.ascii(F.substring(state["counts"], code, F.lit(1))) - zero, lambda c: F.struct(
            F.overlay(state["counts"], F.char(c + zero + by), code, F.lit(1)).alias("counts"),
            (state["total"] + weight(c + by) - weight(c)).alias("total"), state["best"].alias("best")))

    def slide(signs: Column) -> Callable[[Column, Column], Column]:
        def step(state: Column, i: Column) -> Column:
            left = F.when(i >= window, changed(state, F.get(signs, i - window), -1)).otherwise(state)
            entered = _let(left, lambda s: changed(s, F.get(signs, i), 1))
            return _let(entered, lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(i >= window - 1, F.greatest(s["best"], F.log2(F.lit(float(window))) - s["total"] / window))
                .otherwise(0.0).alias("best")))
        return step

    start = F.struct(F.lit(chr(zero) * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    walked = _let(F.split(text, ""), lambda signs: F.aggregate(
        F.sequence(F.lit(0), F.size(signs) - 1), start, slide(signs), lambda s: s["best"]))
    return F.when(F.char_length(text) >= window, walked).otherwise(0.0)


def _is_random(hit: Column, allowed: tuple[str, ...]) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(hit.rlike(pattern), F.lit(bits)).otherwise(least)
    suppressed = F.forall(F.split(hit, SEPARATORS), lambda part: part.rlike(NAME_PART))
    for pattern in allowed:
        suppressed = suppressed | hit.rlike(pattern)
    return F.when(suppressed, False).otherwise(highest_entropy(hit) >= least)


def _as_span(order: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind_order"),
                              F.lit(kind).alias("kind"), s["stop"].alias("stop"))


def _pattern_spans(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches in ``body`` whose group has at least ``least`` characters."""
    long_enough = lambda s: F.char_length(F.regexp_extract(s["hit"], pattern, group)) >= least
    return F.transform(F.filter(_matches(F.col("body"), pattern), long_enough), _as_span(order, kind))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``key``, ``pattern_spans`` and ``spans`` of every whole text, sorted by start.

    ``spans`` adds to the pattern spans those found by entropy that touch none of them.
    """
    return _with_spans(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("body")), allowed).drop("body")


def _with_spans(frame: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """``frame`` with the spans of its column ``body``."""
    by_kind = [_pattern_spans(order, *parts) for order, parts in enumerate(PATTERNS)]
    frame = frame.withColumn("pattern_spans", F.sort_array(F.concat(*by_kind)))
    apart = lambda s: ~F.exists("pattern_spans", lambda p: (p["start"] < s["stop"]) & (s["start"] < p["stop"]))
    random = F.transform(F.filter(_matches(F.col("body"), CANDIDATE), lambda s: apart(s) & _is_random(s["hit"], allowed)),
                         _as_span(len(PATTERNS), "entropy"))
    return frame.withColumn("spans", F.sort_array(F.concat("pattern_spans", random)))


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span (sorted by start; they may overlap) replaced by ``mask``."""
    rest = lambda a: F.substring(text, a["at"] + 1, F.char_length(text))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["stop"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"])
            .otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
            .alias("out")),
        lambda a: F.concat(a["out"], rest(a)))


def without_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` masked."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = _with_spans(docs.select(row, F.coalesce(F.col(text), F.lit("")).alias("body")), allowed)
    clean = F.when(F.size("spans") > 0, masked(F.col("body"), F.col("spans"))).otherwise(F.col("row")[text])
    return found.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
