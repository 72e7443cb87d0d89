"""Find licence notices and licence texts in documents.

A passage is normalised to lower-case words and compared with licence templates
by the Dice coefficient of their word bigrams.  Passages are each line, the text
as a whole, and every run of words up to the longest that can match a template,
so a notice is found wherever it stands and however its lines are wrapped.  Two
sets can only reach a coefficient if they share enough bigrams, so most texts and
most places are ruled out by counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.text_arrays import pieces

# Licences of one family differ in a word or two, so each is listed, or its notices would be taken for a sister's.
_GNU = [("GPL-1.0", "program", "", "1"), ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"),
        ("LGPL-2.0", "library", "Library ", "2"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
        ("LGPL-3.0", "library", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Licence identifiers with the notices that projects put into their files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(licence, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for licence, _, kind, version in _GNU],
    *[(licence, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{kind}General Public License as published by the Free Software Foundation, either version {version} of "
                "the License, or (at your option) any later version.") for licence, work, kind, version in _GNU],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for short, name in _CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in _CREATIVE_COMMONS],
    # How the legal codes open; the rest is much the same in all six.
    *[(f"CC-{short}-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the "
                          f"terms and conditions of this Creative Commons {name} 4.0 International Public License "
                          '("Public License").') for short, name in _CREATIVE_COMMONS],
]

_WORD = re.compile(r"[^\W_]+(?:\.[0-9][^\W_]*)*")


def licence_texts() -> list[tuple[str, str]]:
    """Licence identifiers with full texts, without titles and copyright lines.

    Of GPL-3.0 it is the preamble: the AGPL shares nearly all of the terms.
    """
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def _words(text: str) -> list[str]:
    """Letters and digits only, lower-cased, dots inside numbers kept."""
    return _WORD.findall(text.lower())


class Run(NamedTuple):
    """Successive bigrams from ``first`` up to ``end`` that match a template."""

    excess: int
    dice: float
    first: int
    end: int
    template: int


class Matcher:
    """Templates as sets of numbered word bigrams, and the search for them in one text."""

    def __init__(self, notices: list[tuple[str, str]], least: float):
        split = [(licence, words) for licence, notice in sorted(notices) if len(words := _words(notice)) > 1]
        self.least, self.names = least, [licence for licence, _ in split]
        self.ids = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.numbers = np.zeros((len(self.ids) + 1, len(self.ids) + 1), np.int32)
        coded = [np.array([self.ids[w] for w in words]) for _, words in split]
        for c in coded:
            self.numbers[c[:-1], c[1:]] = 1
        used = np.nonzero(self.numbers)
        self.numbers[used] = np.arange(1, len(used[0]) + 1)
        #: Whether a bigram (row; 0 is any other) belongs to a template (column).
        self.member = np.zeros((len(used[0]) + 1, len(split)), bool)
        for t, c in enumerate(coded):
            self.member[self.numbers[c[:-1], c[1:]], t] = True
        self.sizes = self.member.sum(axis=0)
        #: Bigrams that a passage must share, and the most that it can have, to reach ``least``.
        self.needed = np.ceil(self.sizes * least / (2 - least) - 1e-9)
        self.longest = [math.floor((len(c) - 1) * (2 - least) / least + 1e-9) for c in coded]

    def find(self, text: str) -> dict[tuple[int, str], float]:
        """The best coefficient for each line and licence found there; line 0 is the whole text."""
        lines = [_words(line) for line in text.split("\n")]
        words = list(chain.from_iterable(lines))
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        pairs = self.numbers[ids[:-1], ids[1:]]
        shared = self.member[np.unique(pairs)].sum(axis=0)
        possible = np.flatnonzero((shared >= self.needed) & (shared > 0))
        if not len(possible):
            return {}
        line = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        before = _last_seen(words)
        found: dict[tuple[int, str], float] = {}

        def best(dice: np.ndarray, numbers: np.ndarray) -> None:
            first = dice.argmax(axis=0)
            for at in np.flatnonzero(dice.max(axis=0) >= self.least):
                found[int(numbers[at]), self.names[possible[first[at]]]] = float(dice[first[at], at])

        if len(lines) > 1:
            best((2 * shared[possible] / ((before < 0).sum() + self.sizes[possible]))[:, None], np.array([0]))
        starts = np.searchsorted(line, np.arange(len(lines)))
        new = (line[:-1] == line[1:]) & (before < starts[line[:-1]])
        own, inside = line[:-1][new], self.member[pairs[new]][:, possible]
        count = np.bincount(own, minlength=len(lines))
        best(np.array([2 * np.bincount(own[inside[:, k]], minlength=len(lines)) / (count + self.sizes[t])
                       for k, t in enumerate(possible)]), np.arange(1, len(lines) + 1))

        runs = _apart([run for t in possible for run in _apart(self._runs(t, self.member[pairs, t], before), len(words))], len(words))
        # A line can end before the word that tells sister licences apart; the runs across it know better.
        crossing: dict[int, set[str]] = {}
        for run in runs:
            for number in {0, *range(int(line[run.first]) + 1, int(line[run.end]) + 2)}:
                crossing.setdefault(number, set()).add(self.names[run.template])
        found = {(n, name): dice for (n, name), dice in found.items() if name in crossing.get(n, {name})}
        for run in runs:
            place = int(line[run.first]) + 1, self.names[run.template]
            found[place] = max(run.dice, found.get(place, 0.0))
        return found

    def _runs(self, t: int, mine: np.ndarray, before: np.ndarray) -> list[Run]:
        """The best run from each place where one can start."""
        most, size = self.longest[t], self.sizes[t]
        total = np.concatenate([[0], np.cumsum(mine)])
        at = np.flatnonzero(mine)
        at = at[total[np.minimum(at + most, len(mine))] - total[at] >= self.needed[t]]
        runs = []
        for first in at.tolist():
            new = before[first:first + most] < first
            both = np.cumsum(new & mine[first:first + most])
            dice = 2 * both / (np.cumsum(new) + size)
            last = int(dice.argmax())
            if dice[last] >= self.least:
                # Shared bigrams less those that only the run or only the template has.
                excess = 3 * int(both[last]) - int(new[:last + 1].sum()) - int(size)
                runs.append(Run(excess, float(dice[last]), first, first + last + 1, int(t)))
        return runs


def _last_seen(words: list[str]) -> np.ndarray:
    """For each bigram of the text, where the same one stood last; -1 for none."""
    seen: dict[str, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    pairs = ids[:-1] * len(seen) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    again = pairs[order[1:]] == pairs[order[:-1]]
    before = np.full(len(pairs), -1)
    before[order[1:][again]] = order[:-1][again]
    return before


def _apart(runs: list[Run], words: int) -> list[Run]:
    """Runs that don't overlap, those with the largest excess first."""
    taken, kept = np.zeros(words, bool), []
    for run in sorted(runs, key=lambda r: (-r.excess, -r.dice, r.first)):
        if not taken[run.first:run.end].any():
            taken[run.first:run.end] = True
            kept.append(run)
    return kept


def licences(documents: DataFrame, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] | None = None,
             least: float = 0.8) -> DataFrame:
    """Rows (key, line, licence, dice) for each passage that matches a notice or licence text; line 0 is the whole text.

    Lines count from 1.  A notice inside a line, or wrapped over several, counts
    for the line it begins in.  Of several notices of one licence the best
    counts; a passage that matches two licences equally well gives the first by
    name.  A line that holds notices of two licences gives a row for each.
    Null texts and passages of fewer than two words match nothing.  A document
    of one line is compared once, as line 1.  Repeated rows give one match.
    """
    known = notices if notices is not None else NOTICES + licence_texts()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known, least)
        for batch in pieces(batches, "text"):
            rows = [(i, *place, dice) for i, value in enumerate(batch.column("text").to_pylist()) if value
                    for place, dice in matcher.find(value).items()]
            if rows:
                at, line, licence, dice = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(at)), pa.array(line, pa.int32()), pa.array(licence), pa.array(dice)],
                    ["key", "line", "licence", "dice"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(search, f"key {rows.schema['key'].dataType.simpleString()}, line int, licence string, dice double")
    return (found.groupBy("key", "line", "licence").agg(F.max("dice").alias("dice"))
            .select(F.col("key").alias(key), "line", "licence", "dice"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
