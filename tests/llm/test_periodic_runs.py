"""Runs of repeated words against a direct search, on small made-up texts."""

import random

import pytest

from cauce.llm.periodic_runs import collapse_runs, run_summary


def direct_runs(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(least, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, p, n) for (s, n), p in found.items())


def made_up_texts():
    r = random.Random(7)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "a b c " * 12, "x " * 999 + "y", ("x " * 40 + "y ") * 4]
    for _ in range(120):
        words = []
        while len(words) < r.choice([30, 200, 900]):
            part = [r.choice("abc") for _ in range(r.choice([1, 2, 5, 9, 12, 13, 30, 77, 150]))]
            words += (part * 6)[:int(len(part) * r.choice([1, 2.9, 3, 3.4, 5]))]
        texts.append(r.choice([" ", "\n", "\t  "]).join(words))
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    return texts + [" ".join(thue * 3), " ".join(thue[:300] * 4)]


def test_all_runs_are_found_and_collapsed(spark):
    texts = made_up_texts()
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = direct_runs(words)
        assert [(x.start, x.period, x.length) for x in found[i].runs] == want
        gone = {j for s, p, n in want for j in range(s + p, s + n)}
        assert found[i].text == b" ".join(w for j, w in enumerate(words) if j not in gone).decode() and found[i].n_words == len(words)


def test_summary_names_the_strongest_run(spark):
    rows = [(1, "a " * 30 + "b c " * 20), (2, "no run here"), (None, None), (1, "a " * 30 + "b c " * 20)]
    found = run_summary(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    strong = [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found if r.doc_id == 1]
    assert strong == [(2, 0, 30, 1, 30_000)] * 2
    assert [(r.n_runs, r.start, r.exponent_milli) for r in found if r.doc_id != 1] == [(0, None, None)] * 2


@pytest.mark.parametrize("columns", ["doc_id long, text string", "doc_id long, text string, runs int, n_words int, key int"])
def test_empty_tables_and_clashing_names(spark, columns):
    assert collapse_runs(spark.createDataFrame([], columns)).count() == 0
