"""Learned decision lists that separate junk from usable documents.

Every document gets a few text statistics. Sequential covering then learns an
ordered list of rules from the labelled ones: a rule is a conjunction of
thresholds on those statistics, grown condition by condition on two thirds of
the labelled documents and pruned back on the last third. Learning only needs
class counts per statistic and quantile bin, which Spark aggregates over all
labelled documents; the learned list is one conditional column expression.

Null texts count as empty. Labels that are null or belong to no document are
ignored. Without labels the list has no rules and rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridefold.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Scale-free statistics that rules may test, by name.
RATES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    """``name > threshold`` if ``above``, else ``name <= threshold``."""

    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.name)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all conditions of ``rule`` hold."""
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _removed_chars(text: Column, chars: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def text_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` with the counts and rates of each whole text.

    ``n_repeat_words`` counts the words covered by three-word windows that occur
    at least twice in the text. Equal windows meet by sorting the window hashes
    of a text, so the work stays in the row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(body, F.lit(BLANKS))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    frame = docs.select(
        F.col(key),
        F.when(bare == "", F.array().cast("array<string>"))
        .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        (F.char_length(body) - _removed_chars(body, BLANKS)).cast("long").alias("word_chars"),
        _removed_chars(body, SYMBOLS).cast("long").alias("n_symbols"),
        _removed_chars(body, CAPITALS).cast("long").alias("n_capitals"),
        lines.alias("lines"),
    )
    word = lambda i: F.get("words", i)
    frame = frame.select(
        key, "word_chars", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 4, F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                               lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
        .alias("windows"),
    )
    frame = frame.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    hash_at = lambda i: F.get("sorted", i)["h"]
    starts = F.sort_array(F.transform(
        F.filter("sorted", lambda e, k: F.coalesce(e["h"] == hash_at(k - 1), F.lit(False))
                 | F.coalesce(e["h"] == hash_at(k + 1), F.lit(False))),
        lambda e: e["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"])
    frame = frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return frame.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_capitals", "n_lines",
        *(F.coalesce(F.try_divide(a, b), F.lit(0.0)).alias(name) for name, (a, b) in RATES.items()))


def learn_rules(labelled: DataFrame, bad: Column, key: str = "doc_id", names: list[str] | None = None,
                bins: int = 32, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_covered: int = 5) -> list[Rule]:
    """Rules that find the rows where ``bad`` holds, in the order they were learned.

    A rule is kept if, on the rows held back for pruning, at least
    ``min_precision`` of what it newly covers is bad.
    """
    names = names or list(RATES)
    steps = [i / bins for i in range(1, bins)]
    cuts = labelled.agg(*(F.percentile_approx(n, steps, 10_000).alias(n) for n in names)).first()
    cuts = {n: sorted(set(cuts[n] or [])) for n in names}
    if not any(cuts.values()):
        return []
    bin_of = lambda n: reduce(lambda a, b: a + b, ((F.col(n) > c).cast("int") for c in cuts[n]), F.lit(0))
    held_back = F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0
    # Equal bin vectors are interchangeable, so learning reads their counts only.
    cells = stored(
        labelled.select(bad.cast("int").alias("_bad"), held_back.alias("_prune"),
                        *(bin_of(n).alias(n) for n in names))
        .groupBy("_prune", *names)
        .agg(F.sum("_bad").alias("_bad"), F.count(F.lit(1)).alias("_all")), "rule-cells")
    as_bin = lambda c: Condition(c.name, c.above, cuts[c.name].index(c.threshold))
    inside = lambda rule: holds(tuple(as_bin(c) for c in rule))

    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = cells.where(reduce(lambda a, r: a & ~inside(r), rules, F.lit(True)))
        rule = _grow(left.where(~F.col("_prune")), cuts, inside, max_conditions, min_covered)
        if not rule:
            break
        pruned = left.where("_prune").agg(*(
            F.coalesce(F.sum(F.when(inside(rule[:k]), F.col(c))), F.lit(0)).alias(f"{c}{k}")
            for k in range(1, len(rule) + 1) for c in ("_bad", "_all"))).first()
        worth = lambda k: ((2 * pruned[f"_bad{k}"] - pruned[f"_all{k}"]) / max(1, pruned[f"_all{k}"]), -k)
        best = max(range(1, len(rule) + 1), key=worth)
        if pruned[f"_bad{best}"] < min_precision * max(1, pruned[f"_all{best}"]):
            break
        rules.append(rule[:best])
    return rules


def _grow(cells: DataFrame, cuts: dict[str, list[float]], inside, max_conditions: int,
          min_covered: int) -> Rule:
    """The conjunction found by adding the condition of highest information gain at a time."""
    rule: Rule = ()
    entries = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in cuts)))
    while len(rule) < max_conditions:
        found = (cells.where(inside(rule)).select(entries.alias("e"), "_bad", "_all")
                 .groupBy("e.name", "e.bin").agg(F.sum("_bad").alias("bad"), F.sum("_all").alias("all"))
                 .collect())
        by_name = {n: {r["bin"]: (r["bad"], r["all"]) for r in found if r["name"] == n} for n in cuts}
        bad, rows = (sum(v[k] for v in by_name[next(iter(cuts))].values()) for k in (0, 1))
        if not bad or bad == rows:
            break
        best, gain = None, 1e-9
        for name, seen in by_name.items():
            low_bad = low_all = 0
            for i, cut in enumerate(cuts[name]):
                low_bad, low_all = (x + y for x, y in zip((low_bad, low_all), seen.get(i, (0, 0))))
                for above, p, n in ((False, low_bad, low_all), (True, bad - low_bad, rows - low_all)):
                    if p >= min_covered and (g := p * (math.log2(p / n) - math.log2(bad / rows))) > gain:
                        best, gain = Condition(name, above, cut), g
        if not best:
            break
        rule += (best,)
    return rule


def judged(statistics: DataFrame, rules: list[Rule], min_words: int = 50,
           max_repeated_percent: int = 50) -> DataFrame:
    """``statistics`` with ``base_failed``, ``rule`` (position of the first rule that
    rejects the document, null if none does) and ``kept``."""
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    first = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules))):
        first = F.when(holds(rule), F.lit(k)).otherwise(first)
    return (statistics.withColumn("base_failed", failed).withColumn("rule", first)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document of ``docs``: its statistics and the verdict of the rules
    learned from ``labels`` (doc_id, quality: 0 for junk)."""
    statistics = stored(text_statistics(docs), "text-statistics")
    known = labels.where("quality is not null").select("doc_id", "quality")
    rules = learn_rules(statistics.join(known, "doc_id"), F.col("quality") == 0)
    return judged(statistics, rules)
