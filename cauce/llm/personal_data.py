"""Find personal data in texts: patterns propose spans, validators confirm them, words nearby adjust their score.

A pattern alone proposes too much: long numbers that aren't cards, seven digits
that aren't a phone number.  Each kind therefore starts with a score for its
pattern, spans that fail the kind's check (Luhn, mod-97, ranges) are dropped,
and words close by raise or lower the score.  Well-marked kinds pass on their
own; weak patterns pass only next to a word that speaks for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOUND = "array<struct<kind:string, start:int, end:int, score:double, marked:boolean>>"
#: Characters on both sides of a span in which words count.
_NEARBY = 40
_LESS, _MORE = -0.15, 0.3


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Whether the check digit of a card number is right: from the right, every second digit counts double."""
    digits = [int(c) for c in reversed(digits_of(text))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved to the end."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    return 12 <= len(digits_of(text)) <= 19 and passes_luhn(text)


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_account(text: str) -> bool:
    return 15 <= len(text.replace(" ", "")) <= 34 and passes_mod_97(text)


def _is_number_issued(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``marked`` kinds carry their own mark (an at sign, a plus, a checksum) and need no word nearby."""

    name: str
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float
    marked: bool = True
    speak_for: re.Pattern = re.compile(r"(?!)")
    speak_against: re.Pattern = re.compile(r"(?!)")


_PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|tel[ée]fono|m[óo]vil|t[ée]l[ée]phone|telefon|handy)\b")

# Possessive repeats and the look-behinds keep every search linear in the length of the text.
EMAIL = Kind("email", re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), lambda _: True, 0.9,
             speak_for=re.compile(r"\b(?:e-?mail|mail|contact|correo|courriel)\b"))
IP = Kind("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_address, 0.7,
          speak_for=re.compile(r"\b(?:ip|host|client|server|address)\b"),
          speak_against=re.compile(r"\b(?:version|release|section|build)\b"))
CARD = Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.7,
            speak_for=re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte)\b"),
            speak_against=re.compile(r"\b(?:isbn|order|invoice|serial|tracking)\b"))
PHONE = Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(digits_of(t)) <= 15, 0.7, speak_for=_PHONE_WORDS)
IBAN = Kind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _is_account, 0.9)
LOCAL_PHONE = Kind("phone", re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"), lambda _: True, 0.4,
                   marked=False, speak_for=_PHONE_WORDS)
SOCIAL_SECURITY = Kind("ssn", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), _is_number_issued, 0.4, marked=False,
                       speak_for=re.compile(r"\b(?:ssn|social security)\b"))
#: In the order in which spans with one start are listed.
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, LOCAL_PHONE, SOCIAL_SECURITY)
_BEFORE_AT = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses are found from their at signs, so a long text without any costs one search."""
    end = 0
    for found in EMAIL.pattern.finditer(text):
        at = start = found.start()
        while start > end and not _BEFORE_AT.match(text, start - 1):
            start -= 1
        if start < at:
            end = found.end()
            yield start, end


def spans(text: str, least_score: float) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, marked) by start, then in the order of ``KINDS``; positions are characters, the end exclusive."""
    found: list[tuple[int, int, Kind, float, int]] = []
    for order, kind in enumerate(KINDS):
        proposed = _emails(text) if kind is EMAIL else (m.span() for m in kind.pattern.finditer(text))
        taken = sorted((s, e) for s, e, k, _, _ in found if k.name == kind.name)
        for start, end in proposed:
            if not kind.confirms(text[start:end]):
                continue
            nearby = f"{text[max(0, start - _NEARBY):start]} {text[end:end + _NEARBY]}".lower()
            score = kind.score + _MORE * bool(kind.speak_for.search(nearby)) + _LESS * bool(kind.speak_against.search(nearby))
            before = bisect_left(taken, (end,))
            if score >= least_score and not (before and taken[before - 1][1] > start):
                found.append((start, end, kind, min(score, 1.0), order))
    found.sort(key=lambda f: (f[0], f[4]))
    return [(kind.name, start, end, score, kind.marked) for start, end, kind, score, _ in found]


def personal_spans(text: Column, least_score: float = 0.5) -> Column:
    """The personal data of each text, as an array of kind, start, end, score and marked.

    Whole texts are searched; a null or empty text gives an empty array.  Spans
    of one kind never overlap, those of different kinds may.  Emails, addresses
    and numbers with a check digit or a plus always reach the default score.
    """
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "score", "marked"), s)) for s in spans(t.as_py() or "", least_score)]
                for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                  ("score", pa.float64()), ("marked", pa.bool_())])))

    return search(text)


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the first names the whole stretch."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans_of: pa.Array) -> pa.Array:
        out = []
        for value, held in zip(texts.to_pylist(), spans_of.to_pylist()):
            kept, at = [], 0
            for span in held or ():
                if span["start"] >= at:
                    kept += [value[at:span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            out.append(None if value is None else "".join([*kept, value[at:]]))
        return pa.array(out, pa.string())

    return mask(text, found)


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, with commas between."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four marked kinds, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", personal_spans(F.col("text")).alias("found"))
    kinds = [k.name for k in (EMAIL, IP, CARD, PHONE)]

    def of(*names: str) -> Column:
        return F.filter("found", lambda s: s["marked"] & s["kind"].isin(*names))

    return docs.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
                       F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                       F.size("found").cast("long").alias("n_spans"))
