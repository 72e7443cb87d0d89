"""Personal data in made-up texts; no number or address here is a real person's."""

import random
import re

from pyspark.sql import functions as F

from cauce.llm.personal_data import digits_of, listed, masked, passes_luhn, personal_spans

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits_of(t)) <= 19 and passes_luhn(t)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits_of(t)) <= 15),
}


def expected(text):
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, holds)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if holds(m.group())]
    return [f for _, _, f in sorted(found)]


def search(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("found", personal_spans(F.col("text")))
    return {r.id: r for r in rows.select("id", "found", listed(F.col("found")).alias("all"), masked(F.col("text"), F.col("found")).alias("masked")).collect()}


def test_marked_kinds_equal_plain_patterns(spark):
    r = random.Random(2)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "😀", "1.2.3.4", "255", "256", "0007", "x@y.z", "4111 1111 1111 1111",
             "5500-0000-0000-0004", "+1 (743) 555-3824", "9", "12", "version ", "isbn ", "\n", "_"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 25))) for _ in range(1500)] + [None, "", "@a.b@c.d", "a@b.c_d@e.f", "9" * 2_000, "a" * 3_000]
    found = search(spark, texts)
    for i, text in enumerate(texts):
        marked = [f"{s.kind}:{s.start}:{s.end}" for s in found[i].found if s.marked and s.kind in PLAIN]
        assert marked == expected(text), text


def test_checks_and_nearby_words_decide_weak_patterns(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 thanks", "IBAN DE88 3704 0044 0532 0130 00", "call 555-123-4567 now", "item 555-123-4567 now",
             "SSN 219-09-9999", "part 219-09-9999", "SSN 000-09-9999", "phone +1 555 123 4567"]
    found = search(spark, texts)
    assert [found[i].masked for i in range(8)] == [
        "IBAN [iban] thanks", texts[1], "call [phone] now", texts[3], "SSN [ssn]", texts[5], texts[6], "phone [phone]"]
    assert found[7].all == "phone:6:21"
