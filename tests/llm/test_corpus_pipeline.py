"""Stages of the corpus job on made-up rows whose ids repeat or are missing."""

import random

import corpus_pipeline


def test_documents_with_repeated_or_missing_ids_stay(spark, tmp_path):
    r = random.Random(1)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(50)) for _ in range(7)]
    rows = list(zip([1, 1, None, None, 2, 3, 1], texts)) + [(5, texts[0]), (None, texts[4] + " more")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(9, texts[6])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    read = lambda found: sorted(((x.doc_id, x.text) for x in found.collect()), key=str)

    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert read(kept) == sorted(rows[:7], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert read(clean) == sorted(rows[:6], key=str)
    assert read(corpus_pipeline.mix_sources(spark, clean, str(tmp_path))) == sorted(rows[:6], key=str)


def test_all_stages_in_a_row(spark, tmp_path):
    """Made-up documents in two languages, with copies, a leak, a text without letters and columns named like internal ones."""
    r = random.Random(4)
    vocabulary = {"en": ["the", "and", "house", "with", "garden", "window", "river"], "es": ["el", "y", "casa", "con", "jardín", "ventana", "río"]}
    texts = [(lang, " ".join(r.choice(words) + str(r.randrange(9)) * (r.random() < .3) for _ in range(80)))
             for lang, words in vocabulary.items() for _ in range(30)]
    rows = [(i, text, lang, f"s{i % 3}", len(text or ""), "a", "b") for i, (lang, text) in enumerate([*texts, texts[0], ("en", "123 456"), ("es", None)])]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string, _row string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[5][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "_row"]
        left.append({x.doc_id for x in docs.collect()})
        assert all((x.row, x._row) == ("a", "b") for x in docs.collect())
    assert not left[0] & {61, 62} and len(left[0]) >= 58
    assert left[1] == left[0] - {60} and left[2] == left[1] - {5} and left[3] <= left[2]
    assert {x.shard for x in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(40))
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
