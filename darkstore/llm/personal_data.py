"""Personal data in text, plain or disguised, with its exact place.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand.
Disguised ones are found in a normalised copy: look-alike letters, spelled digits and
written-out "at" and "dot" are replaced, each replacement remembers the characters that
it stands for, and what is found in the copy is traced back to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, each above or below its twin.
_LOOK_ALIKES = str.maketrans("АВЕКМНОРСТХУаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
                             "ABEKMHOPCTXYaeopcyxijsdhqwABEZHIKMNOPTYXoa")
_HIDDEN = "­​‌‍⁠﻿"
# Digits as words in English, German, French and Spanish.
_DIGITS = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve"))
    for word in words.split()}
_SPELLED = "|".join(sorted(_DIGITS, key=len, reverse=True))
_DIGIT = rf"(?:(?:{_SPELLED})(?![^\W\d_])|[0-9])"
_DIGIT_RUN = re.compile(rf"(?<!\w)(?:plus[ -])?{_DIGIT}(?:[ ,.-]{{0,2}}{_DIGIT}){{5,}}", re.I)
_DIGIT_WORD = re.compile(rf"(?<![^\W\d_])(?:plus|{_SPELLED})(?![^\W\d_])", re.I)
# An address part of one to three digits, each a word or not.
_PART = rf"{_DIGIT}(?:[ ,-]{{0,2}}{_DIGIT}){{0,2}}+"
_SPELLED_IP = re.compile(rf"(?<![\w.]){_PART}(?:\.{_PART}){{3}}(?!\.?{_DIGIT})", re.I)
_DOT_DIGIT = re.compile(rf"\.{_DIGIT}", re.I)
_IP_PART, _ONE_DIGIT = re.compile(_PART, re.I), re.compile(rf"{_SPELLED}|[0-9]", re.I)
_AT = r"(?<!\s)\s*+[\[({<]\s*+(?:at|@|ät|arroba|arobase)\s*+[\])}>]\s*+"
_DOT = r"(?<!\s)\s*+[\[({<]\s*+(?:dot|\.|punkt|point|punto)\s*+[\])}>]\s*+"
_WRITTEN_AT, _WRITTEN_DOT = re.compile(_AT, re.I), re.compile(_DOT, re.I)
# Without brackets, "at" is only an address where a written-out dot follows the next word.
_SPOKEN_AT = re.compile(rf"(?<=\w)\s++at\s++(?=[\w.-]++(?:\s++dot\s++[\w-]|{_DOT}))", re.I)
# A bare "dot" counts next to an address's other parts and between numbers.
_SPOKEN_ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]++(?:\s++dot\s++[\w.%+-]++)*+@[\w.-]++(?:\s++dot\s++[\w-]++)*+", re.I)
_SPOKEN_DOT = re.compile(r"\s++dot\s++", re.I)
_NUMBER_DOT = re.compile(rf"(?:[0-9]|(?<![^\W\d_])(?:{_SPELLED}))(\s++dot\s++)(?={_DIGIT})", re.I)
_UNUSUAL = re.compile(f"[{_HIDDEN}Ͱ-ϿЀ-ԯ！-～․﹒٠-٩\U0001d400-\U0001d7ff]")
_HINT = re.compile(r"[\[({<]\s*(?:at|@|ät|arroba|arobase|dot|\.|punkt|point|punto)\s*[\])}>]|\sdot\s", re.I)

Span = tuple[int, int]


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, leftmost first and not overlapping; implausible ones are dropped."""
    found: dict[str, list[Span]] = {"email": [], "ip": [], "card": [], "phone": []}
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found["email"].append((start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found["phone"].append(m.span())
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


class Normalised:
    """A text with some spans replaced, and the way back to its characters."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self.new, self.old, self.edited, done, length = [], [0], [0], [], 0, 0
        for start, end, put in sorted(edits):
            if start < done:
                continue
            parts += [text[done:start], put]
            length += start - done
            self.edited.append((length, length + len(put)))
            self.new += [length, length + len(put)]
            self.old += [start, end]
            length, done = length + len(put), end
        self.text = "".join([*parts, text[done:]])

    def source(self, start: int, end: int) -> Span:
        """The original characters behind a span; a replaced part counts whole."""
        return self._back(start, False), self._back(end, True)

    def _back(self, place: int, end: bool) -> int:
        k = (bisect_right(self.new, place - end) - 1)
        if k % 2:  # within a replacement
            return self.old[k + 1] if end else self.old[k]
        return self.old[k] + place - self.new[k]

    def touched(self, start: int, end: int) -> bool:
        """Whether a replacement lies in the span; the last one that starts before its end reaches furthest."""
        k = bisect_left(self.edited, (end,)) - 1
        if k < 0:
            return False
        a, b = self.edited[k]
        return b > start or a == b == start


def _covered(spans: list[Span], start: int, end: int) -> bool:
    """Whether one of the ordered, separate spans holds all from ``start`` to ``end``."""
    k = bisect_right(spans, start, key=lambda s: s[0]) - 1
    return k >= 0 and end <= spans[k][1]


def _letters(text: str) -> list[tuple[int, int, str]]:
    """Look-alike and compatibility characters by their plain form; hidden ones by nothing."""
    edits = []
    for m in _UNUSUAL.finditer(text):
        put = "" if m[0] in _HIDDEN else unicodedata.normalize("NFKC", m[0]).translate(_LOOK_ALIKES)
        put = str(unicodedata.digit(put)) if len(put) == 1 and put.isdigit() else put
        if put != m[0]:
            edits.append((*m.span(), put))
    return edits


def _ats(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), "@") for written in (_WRITTEN_AT, _SPOKEN_AT) for m in written.finditer(text)]


def _written_dots(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), ".") for m in _WRITTEN_DOT.finditer(text)]


def _spoken_dots(text: str) -> list[tuple[int, int, str]]:
    edits = [(*m.span(1), ".") for m in _NUMBER_DOT.finditer(text)]
    if "@" in text:
        edits += [(*d.span(), ".") for m in _SPOKEN_ADDRESS.finditer(text) for d in _SPOKEN_DOT.finditer(text, *m.span())]
    return edits


def _digits(text: str) -> list[tuple[int, int, str]]:
    """Spelled digits in IP addresses and in runs of six or more."""
    edits, addresses = [], []
    for m in _SPELLED_IP.finditer(text) if len(_DOT_DIGIT.findall(text)) > 2 else ():
        parts = [(*p.span(), "".join(_DIGITS.get(d.lower(), d) for d in _ONE_DIGIT.findall(p[0])))
                 for p in _IP_PART.finditer(text, *m.span())]
        if _DIGIT_WORD.search(text, *m.span()) and all(int(put) <= 255 for *_, put in parts) \
                and text[max(0, m.start() - 5):m.start() - 1].lower() != "plus":
            addresses.append(m.span())
            edits += parts
    for run in _DIGIT_RUN.finditer(text):
        words = [w for w in _DIGIT_WORD.finditer(text, *run.span()) if not _covered(addresses, w.start(), w.start() + 1)]
        for word, after in zip(words, [*words[1:], None], strict=False):
            # The gap up to the next digit goes too, so that any separators between them do no harm.
            end = after.start() if after and not re.search(r"[^ ,.-]", text[word.end():after.start()]) else word.end()
            edits.append((word.start(), end, "+" if word[0].lower() == "plus" else _DIGITS[word[0].lower()]))
    return edits


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans found only after normalising; none lies within a plain one of its kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    steps = [] if text.isascii() else [Normalised(text, _letters(text))]
    now = steps[-1].text if steps else text
    # Each replacement is looked for in what the ones before it left.
    for look in (*((_ats, _written_dots, _spoken_dots) if _HINT.search(now) else ()), _digits):
        if edits := look(now):
            steps.append(Normalised(now, edits))
            now = steps[-1].text
    if not any(step.edited for step in steps):
        return found
    for kind, spans in plain_spans(now).items():
        for start, end in spans:
            touched = False
            for step in reversed(steps):
                touched = touched or step.touched(start, end)
                start, end = step.source(start, end)
            if touched and not _covered(plain[kind], start, end):
                found[kind].append((start, end))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, and ``plain`` and ``disguised`` as arrays of ``(kind, start, end)``.

    Places count characters (code points), the end not included; arrays are ordered by
    kind, then place. Null and empty texts have empty arrays. Whole texts are searched,
    in time that grows in proportion to their length.
    """
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, disguised = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = plain_spans(text)
                for out, by_kind in ((plain, found), (disguised, disguised_spans(text, found))):
                    out.append([{"kind": k, "start": a, "end": b} for k in KINDS for a, b in by_kind[k]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(plain, type=pa.list_(entry)), pa.array(disguised, type=pa.list_(entry))],
                names=["doc_id", "plain", "disguised"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"doc_id bigint, plain {spans}, disguised {spans}")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the plain ones."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    order = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    return found.withColumn("every", ordered).select(
        "doc_id", *(F.size(F.filter("every", of_kind(k))).cast("bigint").alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(F.col("plain")), 256).alias("base_sha256"), joined(F.col("every")).alias("spans"))
