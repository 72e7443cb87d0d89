"""Name the language of a text by how well it compresses after text of each language.

For each language a bounded sample of labelled text becomes a zstandard
raw-content dictionary.  A text is encoded with every dictionary; the language
whose dictionary gives the fewest bytes wins.  If the runner-up is nearly as
small, the text is rejected as undecided.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDECIDED = "und"
RESULT = "language string, score double, accepted boolean"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Long texts are encoded piece by piece, so that the dictionary stays within reach of every part.
_PIECE = 16_384


def _plain(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def dictionaries(labelled: DataFrame, key: str, text: str, language: str, texts: int = 400,
                 chars: int = 400) -> dict[str, bytes]:
    """A dictionary for each language: ``chars`` characters from each of ``texts`` labelled texts at most.

    Texts are picked by a hash of ``key``, and so is the place in each, so reruns
    agree and shared headers don't stand for the text below them.  This bounded
    sample is all that training uses and all that reaches the driver.  Rows
    without a label or without letters are passed over.
    """
    rows = labelled.select(F.col(language).alias("_l"), F.xxhash64(F.lit(5), key).alias("_h"), F.col(text).alias("_t"))
    order = Window.partitionBy("_l").orderBy("_h", "_t")
    place = F.pmod(F.xxhash64(F.lit(6), "_h"), F.greatest(F.char_length("_t") - chars, F.lit(0)) + 1).cast("int") + 1
    part = F.substring("_t", place, F.lit(chars))
    from_first_letter = F.substring("_t", F.regexp_instr("_t", F.lit(r"\p{L}")), F.lit(chars))
    picked = (rows.where(F.col("_l").isNotNull() & F.col("_t").rlike(r"\p{L}"))
              .select("_l", "_h", F.when(part.rlike(r"\p{L}"), part).otherwise(from_first_letter).alias("_t"))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts))
    parts: dict[str, list[str]] = {}
    for row in picked.orderBy("_l", "_n").collect():
        parts.setdefault(row["_l"], []).append(_plain(row["_t"]))
    return {name: " ".join(found).encode() for name, found in parts.items()}


def identify(text: Column, known: dict[str, bytes], least_margin: float = 0.005) -> Column:
    """A struct of language, score and accepted for every text.

    score is the share of bytes saved against the runner-up, 0 to 1.  A text
    is accepted if its score reaches ``least_margin``.  A null text, or one
    without a letter, is ``und`` with score 0 and isn't accepted.  Ties go to
    the first language by name.
    """
    names = sorted(known)

    @F.pandas_udf(RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for name in names:
            words = zstandard.ZstdCompressionDict(known[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            encoders.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        for texts in batches:
            rows = []
            for value in texts:
                data = _plain(value).encode() if value else b""
                if not data or not encoders:
                    rows.append((UNDECIDED, 0.0, False))
                    continue
                sizes = [sum(len(encoder.compress(data[i:i + _PIECE])) for i in range(0, len(data), _PIECE))
                         for encoder in encoders]
                best = min(range(len(names)), key=sizes.__getitem__)
                second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
                score = (second - sizes[best]) / second
                rows.append((names[best], score, score >= least_margin))
            yield pd.DataFrame(rows, columns=["language", "score", "accepted"])

    return classify(text)


def held_out(key: Column) -> Column:
    """True for the quarter of the rows that training never sees."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    known = dictionaries(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), known).alias("_f"))
    return found.select("doc_id", "held_out", F.col("_f.language").alias("lang_pred"), "_f.score", "_f.accepted")
