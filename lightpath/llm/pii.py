"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

Four kinds are always reported where their pattern and check hold: ``email``, ``ip``,
``card`` (Luhn) and ``phone``.  Two more are reported when their score, raised by
telling words close by, reaches a limit: ``iban`` (mod-97) and ``secret`` (long
random keys written as an assignment).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

# Score of a confirmed span without context, and the words that raise it by CONTEXT_BONUS.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.6, "secret": 0.5}
CONTEXT_BONUS = 0.2
CONTEXT_REACH = 40
CONTEXT = {
    "email": re.compile(r"mail|contact|write|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobil|anruf|llam", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
    "secret": re.compile(r"token|key|secret|passw|api|auth", re.I),
}

_LOCAL_TAIL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
# Characters of an account number in each country that issues them.
IBAN_SIZES = {country: int(size) for size, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC",
    "32": "LC", "33": "RU"}.items() for country in countries.split()}
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,128}(?![A-Za-z0-9+/_-])")
_DIGIT = re.compile(r"[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses left to right.  Each ``@`` is visited once, so a very long word costs linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_TAIL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            yield match.span()


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield match.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(match.group())) <= 15:
            yield match.span()


def mod97(code: str) -> bool:
    """The check of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@cache
def code_of(size: int) -> re.Pattern:
    """A code of ``size`` capitals and digits, with single spaces anywhere, that ends at a word's end."""
    return re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{size - 1}}}(?![A-Za-z0-9])")


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers.  Words and numbers after one can look like parts of it, so the country decides
    its length; for countries without a known length the longest that passes the check counts."""
    match = _IBAN.search(text)
    while match:
        start, known = match.start(), IBAN_SIZES.get(match.group()[:2])
        codes = (code_of(size).match(text, start) for size in ([known] if known else range(34, 14, -1)))
        end = next((code.end() for code in codes if code and mod97(code.group().replace(" ", ""))), None)
        if end:
            yield start, end
        match = _IBAN.search(text, end or start + 1)


def secrets(text: str) -> Iterator[tuple[int, int]]:
    """Key-like strings: long, with both letters and at least eight digits."""
    for match in _SECRET.finditer(text):
        key = match.group()
        if len(_DIGIT.findall(key)) >= 8 and any(c.isalpha() for c in key):
            yield match.span()


FINDERS = {"email": emails, "ip": addresses, "card": cards, "phone": phones, "iban": ibans, "secret": secrets}


def find_spans(text: str, least_score: float = 0.7) -> list[dict]:
    """All spans of ``text``, by kind in the order of ``KINDS``, then by start; ends are exclusive."""
    has_digit = _DIGIT.search(text) is not None
    found = []
    for kind in KINDS:
        if kind != "email" and not has_digit:
            continue
        for start, end in FINDERS[kind](text):
            near = text[max(0, start - CONTEXT_REACH):start] + " " + text[end:end + CONTEXT_REACH]
            score = round(min(1.0, PRIOR[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near))), 3)
            if kind in BASE_KINDS or score >= least_score:
                found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def mask(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def personal_data(documents: DataFrame, least_score: float = 0.7) -> DataFrame:
    """``(doc_id, spans)`` for every document; positions count code points.

    A null text counts as empty and has no spans.  Repeated rows are answered one by one.
    Columns other than doc_id and text are not read.
    """
    def scan(batches):
        for batch in batches:
            spans = [find_spans(text or "", least_score) for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "spans": spans}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), scan, f"doc_id {kind}, spans {SPAN_TYPE}")


def mask_documents(documents: DataFrame, least_score: float = 0.7) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` masked; null texts stay null."""
    def scan(batches):
        for batch in batches:
            texts = [text and mask(text, find_spans(text, least_score)) for text in batch.column("text").to_pylist()]
            yield {name: batch.column(name) for name in batch.schema.names} | {"text": texts}

    return map_batches(documents, scan, documents.schema)


def span_report(documents: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the always-reported spans, and all spans as ``kind:start:end`` text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(documents).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
