"""Filters, mixing and sharding on small made-up rows."""

import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cauce.llm import benchmark_leaks, language_id, license_match, quality_rules, source_mix, stratified_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_leaks_match_brute_force(spark):
    r = random.Random(5)
    items = [" ".join(f"w{r.randrange(500)}" for _ in range(n)) for n in (4, 5, 9, 16, 40, 41, 90, 2)]
    noise = lambda n: " ".join(f"w{r.randrange(500)}" for _ in range(n))
    texts = [None, "", "...", items[0]]
    for item in items:
        w = item.split()
        texts += [noise(600) + " " + item.upper() + ", " + noise(900), " ".join(w[: int(len(w) * 0.7)]), " ".join(w[: int(len(w) * 0.95)])]
    items += [None, "!"]

    def sets(t, width):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)}

    wanted = set()
    for k, x in enumerate(items):
        width = min(5, len(re.findall(r"[^\W_]+", x or "")))
        wanted |= {(i, k) for i, t in enumerate(texts) if width and len(sets(x, width) & sets(t, width)) >= 0.8 * len(sets(x, width))}
    assert {(4, 0), (25, 7)} <= wanted
    found = benchmark_leaks.leaks(spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string"),
                                  spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert [tuple(x) for x in sorted(found.select("doc_id", "item_id").collect())] == sorted(wanted)


def test_repeated_words_match_brute_force(spark):
    texts = ["a a a a", "a b c a b c", "x y", "", None, "a b c d a b c e b c e", "one\ttwo three one two\nthree", "q " * 50, "A b c a b c"]
    got = {r.doc_id: r for r in quality_rules.text_statistics(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        runs = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        covered = {j + k for j in range(len(w) - 2) if runs[tuple(w[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_rules_find_symbol_spam_and_keep_prose(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(5))
    rows = [(i, " ".join(word() + ("***" if i % 4 == 0 else "") for _ in range(60)), int(i % 4 != 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    counted = quality_rules.text_statistics(docs, "doc_id", "text")
    rules = quality_rules.learn_rules(counted, docs.where("doc_id < 160").select("doc_id", "quality"), "doc_id", "quality")
    judged = counted.withColumn("rule", quality_rules.verdict(rules)).join(docs, "doc_id").where("doc_id >= 160")
    assert rules and judged.where(F.col("rule").isNull() == (F.col("quality") == 1)).count() == 80
    assert quality_rules.learn_rules(counted, docs.where("quality = 1").select("doc_id", "quality"), "doc_id", "quality") == []


def test_licence_notices(spark):
    rows = [(1, "Intro.\nreleased under the  MIT license\nEnd."), (2, "Licensed under the Apache License, Version 2.0."), (3, None),
            (4, ""), (5, "We have a licence to sell wine under the old law of the land."), (1, "Intro.\nreleased under the  MIT license\nEnd.")]
    got = license_match.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.line, x.licence) for x in got) == [
        (1, 0, "MIT"), (1, 2, "MIT"), (2, 1, "Apache-2.0")]


def test_licences_across_lines_and_inside_paragraphs(spark):
    texts = dict(license_match.licence_texts())
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    filler = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + textwrap.fill(texts["MIT"], 70)),
        (2, "// Copyright 2020 The Authors.\n// Use of this source code is governed\n// by a BSD-style license that can be found\n"
            "// in the LICENSE file.\n" + filler),
        (3, f"{filler} Released under the MIT License. {filler} Licensed under CC BY-SA 4.0. {filler}"),
        (4, f"{filler}\n" + textwrap.fill(header, 60, initial_indent=" * ", subsequent_indent=" * ") + f"\n{filler}"),
        (5, "Some Tool\n" + textwrap.fill(texts["BSD-2-Clause"], 80)),
        (6, f"{filler}\nThis work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License.\n{filler}"),
        (7, filler)]
    got = license_match.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.line, x.licence) for x in got) == [
        (1, 0, "MIT"), (1, 5, "MIT"), (2, 2, "BSD-3-Clause"), (3, 1, "CC-BY-SA-4.0"), (3, 1, "MIT"), (4, 2, "GPL-2.0"),
        (5, 0, "BSD-2-Clause"), (5, 2, "BSD-2-Clause"), (6, 2, "CC-BY-SA-4.0")]


def test_languages_of_held_out_text(spark):
    vocabulary = {"aa": "ka lo mi tu ren sal".split(), "bb": "wixt qurz pleff gnorr strump vlek".split()}
    r = random.Random(2)
    rows = [(i, " ".join(r.choice(vocabulary[l]) + r.choice(vocabulary[l]) for _ in range(40)), l) for i in range(200) for l in ["ab"[i % 2] * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.dictionaries(docs.where("doc_id < 120"), "doc_id", "text", "lang")
    odd = spark.createDataFrame([(900, None, None), (901, "12 %%", None), (902, "", None)], docs.schema)
    got = docs.where("doc_id >= 120").union(odd).select("doc_id", "lang", language_id.identify(F.col("text"), known).alias("f")).collect()
    assert all(x.f.language == (x.lang or "und") and x.f.accepted == (x.lang is not None) and 0 <= x.f.score <= 1 for x in got)


def test_targets_stop_at_their_limit():
    sources = [source_mix.Source("a", 10, 5), source_mix.Source("b", 500, 2), source_mix.Source("c", 490, 1), source_mix.Source("d", 0, 5)]
    given = source_mix.targets(sources, 1000, 3)
    assert given[0] == 30 and given[3] == 0 and sum(given) == pytest.approx(1000) and given[1] == pytest.approx(2 * given[2])


def test_mix_meets_targets_and_repeats(spark):
    r = random.Random(4)
    rows = [(i, r.choice(["a", "b", None]), r.choice([0, 5, 60, 900, None])) for i in range(300)] + [(7, "a", 60)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    mixed = lambda: sorted(map(tuple, source_mix.mix(docs, "doc_id", "source", "size", [5.0, 2.0, 1.0]).drop("shards").collect()))
    got = mixed()
    assert len(got) == 302 and all(taken <= 3 * size for _, size, _, _, taken in got)
    for target in {x[3] for x in got}:
        assert sum(x[4] for x in got if x[3] == target) == pytest.approx(target, abs=5)
    assert got == mixed()


def test_mix_meets_targets_of_thousands_of_sources(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('s', id) as source", "1000 as size")
    got = source_mix.mix(docs, "doc_id", "source", "size", [5.0, 2.0, 1.0]).collect()
    assert len(got) == 5000 and all(abs(x.taken - x.target) <= 0.5 for x in got)
    shards = Counter(s for x in got for s in x.shards)
    assert len(shards) == 40 and all(x.shards for x in got)


def test_partly_taken_blocks_are_spread_over_shards():
    sources = [source_mix.Source(str(i), 1000, 1) for i in range(5000)]
    totals = Counter()
    for _, _, words, shard in source_mix.block_plan(sources, [375.0] * 5000, 250, 40, 1):
        totals[shard] += words
    assert sum(totals.values()) == 375 * 5000 and max(totals.values()) < 1.2 * min(totals.values())


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(1000)] + [(5, None), (5, None)]
    got = stratified_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), "doc_id", "source", 8).collect()
    sizes = Counter(x.shard for x in got)
    assert len(got) == 1002 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(x.shard, x.slot) for x in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    hot = Counter(x.shard for x in got if x.source == "hot")
    assert max(hot.values()) - min(hot.values()) <= 4
    assert stratified_shards.assign_shards(spark.createDataFrame([], "doc_id long, source string"), "doc_id", "source", 8).count() == 0
