"""Deduplication against brute force, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from cauce.llm import line_spread, repeated_text, shingle_join, text_arrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n)]


def shingles(text, width):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def near_copies():
    rows, r = [], random.Random(3)
    for base in range(12):
        text = words(r.randint(20, 120), base)
        for _ in range(6):
            copy = list(text)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = f"x{r.random()}"
            rows.append(" ".join(copy))
    return rows + [None, "", "  \n", "one", "ONE", "two words", "Two  Words", rows[0], rows[0].upper()]


def test_groups_match_all_pairs(spark):
    texts = near_copies()
    for width, least in ((3, 0.9), (5, 0.8)):
        found = shingle_join.similar_groups(
            spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=width, least=least)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
        sets, parent = [shingles(t, width) for t in texts], list(range(len(texts)))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and len(a & sets[j]) >= least * len(a | sets[j]) - 1e-9:
                    x, y = root(i), root(j)
                    parent[max(x, y)] = min(x, y)
        assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_each_text_of_a_repeated_key_keeps_its_links(spark):
    first, second = words(60, 50), words(60, 51)
    rows = [(1, first), (1, second), (2, [*first, "more"]), (3, [*second, "more"]), (4, words(60, 52))]
    found = shingle_join.similar_groups(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_groups_of_nothing(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def expected_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), hashlib.sha256(kept).hexdigest()


def check_removal(spark, texts, length=400):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in repeated_text.remove_repeats(rows, length=length).collect()}
    assert found == dict(enumerate(expected_removal(texts, length)))


def test_repeated_passages_match_brute_force(spark):
    long = " ".join(words(400, 1))
    check_removal(spark, [long, long[300:1100], "né " * 300, "a" * 900, None, "", long[:399], "x" + long[5:600] + long[700:1300],
                          " ".join(words(300, 2)), "\n".join(words(90, 4))])


def test_passage_around_one_frequent_anchor(spark):
    """More distinct surroundings of one passage than a shard takes."""
    passage = " ".join(words(200, 9))[:404]
    check_removal(spark, [f"{i:05d}{i * 7919 % 10007:05d}"[::-1] + passage + f"{i * 31 % 1301:05d}" * 8 for i in range(1300)])


def test_lines_count_sites_not_copies(spark):
    rows = [(i, f"s{i % 12}", f"Footer\nown line {i}\n\nlocal") for i in range(24)] + [(90, "s0", None), (91, None, "footer"), (92, "s1", "")]
    rows += [(100 + i, "s3", "often here") for i in range(30)]
    pages = spark.createDataFrame(rows, "doc_id long, site string, text string")
    got = {r.doc_id: r for r in line_spread.drop_widespread_lines(pages, "doc_id", "text", "site", least_sites=12).collect()}
    assert got[3].text == "own line 3\n" and got[3].n_removed == 2 and got[3].n_lines == 4
    assert got[90].text is None and got[92].text == "" and got[91].text == "" and got[100].text == "often here"
    none = line_spread.drop_widespread_lines(pages, "doc_id", "text", "site", least_sites=13)
    assert none.selectExpr("sum(n_removed)").first()[0] == 0


def test_lines_near_the_threshold_and_far_above_it_go(spark):
    """Made-up footers on 9, 10, 11 and 90 sites; rows without a key are cleaned too."""
    rows = [(None if s % 4 == 0 else s, f"s{s}", f"foot {n}\nbody {n} {s}") for n in (9, 10, 11, 90) for s in range(n)]
    pages = spark.createDataFrame(rows, "doc_id long, site string, text string")
    got = line_spread.drop_widespread_lines(pages, "doc_id", "text", "site", least_sites=10).collect()
    assert sorted(r.text for r in got) == sorted(t if t.startswith("foot 9\n") else t.split("\n")[1] for _, _, t in rows)


def test_long_texts_are_cut_in_parts_without_losing_passages():
    r = np.random.default_rng(1)
    data = r.integers(97, 123, 5000).astype(np.uint8)
    whole = repeated_text.chunks_of(data, np.array([0, len(data)]), 400)
    starts = lambda found, by=0: {(int(a), i + by) for a, f, l in zip(found[0], found[3], found[4]) for i in range(f, l + 1)}
    parts = set().union(*(starts(repeated_text.chunks_of(part := data[i:i + 1000 + 399], np.array([0, len(part)]), 400), i)
                          for i in range(0, len(data) - 399, 1000)))
    assert parts == starts(whole)


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    data = np.frombuffer(b"one two  three one " * 40 + b"x" * 90 + b" two", np.uint8)
    whole = text_arrays.word_hashes(data, np.array([0, 200, len(data)]))
    monkeypatch.setattr(text_arrays, "_STRETCH", 16)
    again = text_arrays.word_hashes(data, np.array([0, 200, len(data)]))
    assert (whole[0] == again[0]).all() and (whole[1] == again[1]).all()
