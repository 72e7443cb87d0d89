"""Languages of made-up words."""

import random

from pyspark.sql import functions as F

from cauce.llm import language_id


def test_headers_in_another_language_are_not_learnt(spark):
    vocabulary = {"aa": "ka lo mi tu ren sal".split(), "bb": "wixt qurz pleff gnorr strump vlek".split()}
    r = random.Random(6)
    text = lambda language, n: " ".join(r.choice(vocabulary[language]) + r.choice(vocabulary[language]) for _ in range(n))
    rows = [(i, text("bb", 60) + "\n" + text("aa", 900), "aa") if i % 2 else (i, text("bb", 900), "bb") for i in range(80)]
    rows += [(80, "a" + "1" * 5000, "cc")]
    known = language_id.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    assert known["cc"] == b"a"
    asked = spark.createDataFrame([(text("aa", 40),) for _ in range(20)], "text string")
    got = asked.select(language_id.identify(F.col("text"), known).alias("f")).collect()
    assert all(x.f.language == "aa" and x.f.accepted for x in got)
