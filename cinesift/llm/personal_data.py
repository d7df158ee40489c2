"""Find personal data: patterns propose spans, checksums confirm them, context adds weight.

E-mail and IP addresses, payment cards and international phone numbers follow fixed rules
and are always reported. Bank account numbers and shorter card numbers are looser patterns:
they count once their checksum holds and, for short cards, a word nearby speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cinesift.llm.spans import masked

#: Kinds in the order in which spans are listed; the last is only found by its checksum.
KINDS = ("email", "ip", "card", "phone", "iban")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an international bank account number, by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20,
}
ACCOUNTS = {code: re.compile(f"[A-Z0-9](?: ?[A-Z0-9]){{{size - 1}}}(?![A-Za-z0-9])") for code, size in IBAN_LENGTHS.items()}
#: Words before a span that make it more likely, by kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|credit|visa|mastercard|amex|payment)", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)", re.IGNORECASE),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)", re.IGNORECASE),
}
CONTEXT_CHARS = 40
#: Score before context: a pattern alone, and one whose checksum holds.
PATTERN, CHECKED, NEARBY, ACCEPTED = 0.6, 0.8, 0.2, 0.8
SPANS = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("score", T.DoubleType())
    .add("fixed", T.BooleanType())
)


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check of payment cards."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the mod-97 check of IBANs."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers: as long as their country's are, with a checksum that holds."""
    m = IBAN.search(text)
    while m:
        account = ACCOUNTS[m[1]].match(text, m.start()) if m[1] in ACCOUNTS else None
        if account and mod97(account[0].replace(" ", "")):
            yield account.span()
            m = IBAN.search(text, account.end())
        else:
            m = IBAN.search(text, m.end())


def _proposed(text: str) -> Iterator[tuple[str, int, int, float, bool]]:
    """Kind, start, end, score and whether the span counts by its rule alone."""
    yield from (("email", a, b, PATTERN, True) for a, b in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            yield "ip", *m.span(), PATTERN, True
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            long = len(digits) >= 16
            yield "card", *m.span(), CHECKED if long else PATTERN, long
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(DIGIT.findall(m[0])) <= 15:
                yield "phone", *m.span(), PATTERN, True
    yield from (("iban", a, b, CHECKED, False) for a, b in accounts(text))


def find_personal_data(text: str) -> list[tuple[str, int, int, float, bool]]:
    """Kind, start, end, score (0 to 1) and fixed (found by rule alone), by kind, then start."""
    found = []
    for kind, start, end, score, fixed in _proposed(text):
        if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + NEARBY)
        if fixed or score >= ACCEPTED:
            found.append((kind, start, end, score, fixed))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


@F.arrow_udf(SPANS)
def _personal(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score", "fixed")
    rows = [[dict(zip(names, x)) for x in find_personal_data(t.as_py() or "")] for t in texts]
    return pa.array(rows, to_arrow_type(SPANS))


def personal_data(text: Column) -> Column:
    """The personal data of a text column as an array of (kind, start, end, score, fixed).

    Places count code points and the end is exclusive. Null and empty texts have none.
    """
    return _personal(text)


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array) -> pa.Array:
    whole = [t.as_py() for t in texts]
    found = [find_personal_data(t) if t else [] for t in whole]
    return pa.array([masked(t, [(a, b, f"[{k.upper()}]") for k, a, b, *_ in x]) if x else t for t, x in zip(whole, found)], pa.string())


def mask_personal_data(text: Column) -> Column:
    """The text with every find replaced by its kind, such as [EMAIL]; null stays null."""
    return _mask(text)
