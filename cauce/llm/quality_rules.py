"""Readable quality rules, learnt from labelled documents.

Sequential covering: each rule is a conjunction of thresholds on text
statistics.  It is grown on one part of the labels until it covers hardly any
good document, pruned on the other part, and what it covers is set aside before
the next rule.  The result is an ordered list, emitted as one conditional
expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.expressions import let
from cauce.llm.storage import stored

BLANK = r"[\x20\x09-\x0D]+"
#: Statistics that rules may use, each from the columns of ``text_statistics``.
SIGNALS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - 3),
                           lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, j: F.coalesce(F.get(s, j - 1)["x"] == e["x"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["x"] == e["x"], F.lit(False))), lambda e: e["i"])))
        # Each repeated window adds the words up to the next one, three at most.
        return let(again, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - at, F.lit(3)))),
            F.lit(0), lambda a, x: a + x))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) >= 3, let(
        windows(h), lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), covered(x)))))
    return F.coalesce(counted, F.lit(0)).cast("long")


def text_statistics(documents: DataFrame, key: str, text: str) -> DataFrame:
    """key with n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words.

    A null text has zeros throughout.  Lines without a word count as no lines.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias(key), value.alias("_text"))
    words = F.filter(F.split("_text", BLANK), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")
    split = rows.select(
        key, let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r"))).alias("_w"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("d"))).alias("_l"),
        F.char_length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    return split.select(key, F.col("_w.n").alias("n_words"), "word_chars", "n_symbols", F.col("_l.d").alias("n_dup_lines"),
                        F.col("_w.r").alias("n_repeat_words"), "n_capitals", F.col("_l.n").alias("n_lines"))


@dataclass(frozen=True)
class Test:
    signal: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(SIGNALS[self.signal])
        return value > self.cut if self.above else value <= self.cut


@dataclass
class Cell:
    """Labelled documents whose signals lie between the same cuts."""
    bins: dict[str, int]
    bad: list[int]
    good: list[int]


def _counts(cells: list[Cell], part: int) -> tuple[int, int]:
    return sum(c.bad[part] for c in cells), sum(c.good[part] for c in cells)


def learn_rules(statistics: DataFrame, labels: DataFrame, key: str, label: str, most_rules: int = 12,
                most_tests: int = 4, least_precision: float = 0.9) -> list[list[Test]]:
    """Rules that name bad documents (label 0), in order.

    All labelled rows count: Spark reduces them to cells between candidate
    cuts, five quantiles of either class.  The driver gets at most
    (2 x 5 + 1)^6 cells in theory and far fewer than labelled rows in practice,
    since signals are strongly linked.  Null labels are passed over; without
    labels of both classes there are no rules.
    """
    rows = statistics.join(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_y")), key).select(
        (F.crc32(F.col(key).cast("string")) % 3 == 0).cast("int").alias("part"), (F.col("_y") == 0).alias("bad"),
        *[F.expr(e).cast("double").alias(s) for s, e in SIGNALS.items()])
    shares = [0.01, 0.1, 0.5, 0.9, 0.99]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(s, shares, 1000).alias(s) for s in SIGNALS]).collect()
    if len(found) < 2:
        return []
    cuts = {s: sorted({x for r in found for x in r[s]}) for s in SIGNALS}
    binned = rows.select("part", "bad", *[
        sum(((F.col(s) > c).cast("int") for c in cuts[s]), F.lit(0)).alias(s) for s in SIGNALS])
    cells: dict[tuple, Cell] = {}
    for r in binned.groupBy("part", "bad", *SIGNALS).count().toLocalIterator():
        bins = {s: r[s] for s in SIGNALS}
        cell = cells.setdefault(tuple(bins.values()), Cell(bins, [0, 0], [0, 0]))
        (cell.bad if r["bad"] else cell.good)[r["part"]] += r["count"]
    return cover(list(cells.values()), cuts, most_rules, most_tests, least_precision)


def cover(cells: list[Cell], cuts: dict[str, list[float]], most_rules: int, most_tests: int,
          least_precision: float) -> list[list[Test]]:
    """Sequential covering over counted cells: part 0 grows rules, part 1 prunes them."""
    def passes(test: Test) -> Callable[[Cell], bool]:
        at = cuts[test.signal].index(test.cut)
        return lambda c: (c.bins[test.signal] > at) == test.above

    candidates = [Test(s, above, cut) for s, values in cuts.items() for cut in values for above in (True, False)]
    rules: list[list[Test]] = []
    while len(rules) < most_rules:
        inside, rule = cells, []
        while len(rule) < most_tests:
            bad, good = _counts(inside, 0)
            if not bad or not good:
                break

            def gain(test: Test) -> float:
                b, g = _counts([c for c in inside if passes(test)(c)], 0)
                return b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0

            best = max(candidates, key=gain)
            if gain(best) <= 1e-9:
                break
            rule.append(best)
            inside = [c for c in inside if passes(best)(c)]

        def value(n: int) -> float:
            b, g = _counts([c for c in cells if all(passes(t)(c) for t in rule[:n])], 1)
            return (b - g) / (b + g) if b + g else -1.0

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=lambda n: (value(n), -n))]
        covered = [c for c in cells if all(passes(t)(c) for t in rule)]
        bad, good = (sum(x) for x in zip(_counts(covered, 0), _counts(covered, 1)))
        if bad < least_precision * (bad + good) or not bad:
            break
        rules.append(rule)
        cells = [c for c in cells if not all(passes(t)(c) for t in rule)]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The number of the first rule that a row meets, or null: an ordered conditional expression."""
    found = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for test in rule:
            holds = holds & test.column()
        found = F.when(holds, n).otherwise(found)
    return found


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether to keep it.

    Texts under 50 words, and those with over half of their words in repeated
    windows, fail outright; the learnt rules judge the rest.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = stored(text_statistics(docs, "doc_id", "text"), "text-statistics")
    rules = learn_rules(counted, spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
