"""Personal data in texts: anchors found by one Aho-Corasick pass, boundaries set by local parsers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found at cue words and URL schemes, reported after the base kinds.
CUED_KINDS = ("iban", "ssn", "account", "login", "secret", "token")

#: Cue words, in lower case, and the kind of value that may follow each.
CUES = {
    "iban": "iban",
    "ssn": "ssn",
    "social security": "ssn",
    "account": "account",
    "konto": "account",
    "cuenta": "account",
    "compte": "account",
    "password": "secret",
    "passwd": "secret",
    "token": "token",
}

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]++:[^\s/@]++)@")
GAP = r"(?:\s?(?:no\.?|number|nr\.?))?\s?[:=#]?\s?[\"']?"
VALUES = {
    "iban": re.compile(GAP + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "ssn": re.compile(GAP + r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
    # Eight digits that read as a day are one.
    "account": re.compile(GAP + r"(?!(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?![0-9]))([0-9]{6,17})(?![0-9])"),
    "secret": re.compile(r"\s?[:=]\s?[\"']?([A-Za-z0-9+/_-]{8,}+)"),
    # Without a digit, what follows is the name of a token.
    "token": re.compile(r"\s?[:=]\s?[\"']?(?=[A-Za-z+/_-]*[0-9])([A-Za-z0-9+/_-]{8,}+)"),
}

#: Characters of an IBAN by country; elsewhere the checksum alone decides where it ends.
IBAN_SIZES = {
    **dict.fromkeys(("AT", "EE", "LT", "LU"), 20),
    **dict.fromkeys(("CH", "HR", "LI", "LV"), 21),
    **dict.fromkeys(("BG", "DE", "GB", "IE"), 22),
    **dict.fromkeys(("CZ", "ES", "RO", "SE", "SK"), 24),
    **dict.fromkeys(("FR", "GR", "IT", "MC", "SM"), 27),
    **dict.fromkeys(("CY", "HU", "PL"), 28),
    **dict.fromkeys(("DK", "FI", "NL"), 18),
    **{"NO": 15, "BE": 16, "SI": 19, "PT": 25, "IS": 26, "TR": 26, "MT": 31},
}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def iban_end(value: str) -> int:
    """Where the IBAN that a value starts with ends, 0 without one; capitals and numbers may follow it after a blank.

    The country's own size is tried first, then all groups from the longest value down.
    """
    ends = [len(value), *(i for i in range(len(value) - 1, 0, -1) if value[i] == " ")]
    sizes = {end: end - value.count(" ", 0, end) for end in ends}
    likely = sorted((end for end in ends if sizes[end] >= 15), key=lambda end: sizes[end] != IBAN_SIZES.get(value[:2]))
    return next((end for end in likely if is_iban(value[:end])), 0)


@cache
def anchor_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign, 1))
    found.add_word("://", ("login", 3))
    for cue, kind in CUES.items():
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All personal data in a text as (kind, start, end), by kind as listed above, then by start.

    Within a kind, spans are leftmost and don't overlap: a new one starts after
    the last candidate of its kind, also when that candidate failed its check.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS + CUED_KINDS}
    past = dict.fromkeys(spans, 0)
    for last, (anchor, width) in anchor_automaton().iter(text):
        at = last - width + 1
        if anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                spans["email"].append((start, m.end()))
                past["email"] = m.end()
        elif anchor == "+":
            if at >= past["phone"] and (m := PHONE.match(text, at)):
                past["phone"] = m.end()
                if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif anchor.isdigit():
            if at >= past["ip"]:
                m = ADDRESS.match(text, at)
                # Where no address starts at a number, none starts within it.
                past["ip"] = (m or DIGITS.match(text, at)).end()
                if m and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                    spans["ip"].append(m.span())
            if at >= past["card"] and (m := CARD.match(text, at)):
                past["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(m.span())
        elif at >= past[anchor]:
            m = LOGIN.match(text, at) if anchor == "login" else VALUES[anchor].match(text, last + 1)
            size = 0 if not m else iban_end(m[1]) if anchor == "iban" else len(m[1])
            if size:
                spans[anchor].append((m.start(1), m.start(1) + size))
                past[anchor] = m.start(1) + size
    return [(kind, *span) for kind, found in spans.items() for span in found]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in brackets; spans that overlap become one, named for the first."""
    out, past = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= past:
            out += [text[past:start], f"[{kind.upper()}]"]
        past = max(past, end)
    return "".join([*out, text[past:]])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for text in batch.column(1):
            found = find_spans(text.as_py() or "")
            named = [(kind, f"{kind}:{start}:{end}") for kind, start, end in found]
            base = ",".join(name for kind, name in named if kind in BASE_KINDS)
            counts = [sum(kind == k for k, _ in named) for kind in BASE_KINDS]
            row = [*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(name for _, name in named)]
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text, as code-point spans.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, the number of e-mail addresses, IP addresses, card numbers
    and phone numbers, a SHA-256 digest of those spans, and all spans as
    ``kind:start:end``, comma-joined. A null text counts as empty: no spans.
    """
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_reports, f"doc_id long, {counts}, base_sha256 string, spans string")


@F.udf(StringType(), useArrow=True)
def redacted(text):
    """The text with personal data replaced by its kind in brackets; null stays null."""
    return None if text is None else redact(text, find_spans(text))


redacted = redacted.asNondeterministic()


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document, with the digests that audits compare."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
