"""Personal data in texts: patterns propose spans, validators confirm them, context adjusts a score.

Spans of the kinds in ``BASE`` are confirmed by their validator alone and always reported.  Those of
the kinds in ``SCORED`` start from a score of their own, which rises if one of the kind's context words
stands close by and falls if a word that speaks against it does; they are reported from
``THRESHOLD`` on.  Offsets count code points, the end exclusive.  Null and empty texts hold no spans;
every row is reported, repeated rows and rows without an id included.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common

BASE = ("email", "ip", "card", "phone")
SCORED = ("iban", "ssn", "secret")
THRESHOLD = 0.5
CONTEXT_CHARS = 48

_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match of this kind starts inside a run of digits, so the lookbehind only spares failing attempts.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Length of an account number by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> re.Pattern:
    """Account numbers in groups of four: of the country's length, or of any where none is known."""
    known = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + f" ?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0)
             for n, codes in _IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(_IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})\b")


_IBAN = _iban_pattern()
_SSN = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")

# Access keys and tokens that services issue, by their fixed beginnings.
_TOKEN = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}"
                    r"|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"
                    r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)(?![A-Za-z0-9])")
# A value that the text itself calls a secret.
_NAMED = re.compile(r"(?<![A-Za-z])(?:password|passwd|passphrase|secret|token|(?:api|access|secret)[_ -]?key)[\"']?[ \t]*[:=][ \t]*"
                    r"[\"']?([^\s\"',;]{8,})", re.I)

_FOR = {"secret": re.compile(r"(?:password|passwd|passphrase|secret|token|key|credentials?)\b", re.I),
        "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
        "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I)}
_AGAINST = re.compile(r"\b(?:order|part|serial|version|isbn|example)\b", re.I)
_START = {"iban": 0.7, "ssn": 0.3, "secret": 0.6}


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """The check digit of card numbers holds."""
    doubled = [int(c) for c in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of an international bank account number hold."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each "@" looks back over its local part and ahead over its host once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        host = _EMAIL_HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """A finder of non-overlapping matches, of which those that fail the validator are dropped."""
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers; after an invalid one the search goes on inside it, where a valid one may begin."""
    found = _IBAN.search(text)
    while found:
        valid = mod_97(found[0])
        if valid:
            yield found.span()
        found = _IBAN.search(text, found.end() if valid else found.start() + 1)


def mixed(value: str) -> bool:
    """Letters and digits of some variety, as generated secrets have and words and placeholders don't."""
    return len(set(value)) >= 6 and any(map(str.isalpha, value)) and any(map(str.isdigit, value))


def secrets(text: str) -> Iterator[tuple[int, int]]:
    """Issued tokens and named secret values; of two that overlap, the one that starts first or is longer."""
    spans = [m.span() for m in _TOKEN.finditer(text)] + [m.span(1) for m in _NAMED.finditer(text)]
    last = 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= last and mixed(text[start:end]):
            yield start, end
            last = end


FINDERS = {
    "email": emails,
    "ip": matches(_IP, lambda x: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in x.split("."))),
    "card": matches(_CARD, lambda x: 16 <= len(d := digits(x)) <= 19 and luhn(d)),
    "phone": matches(_PHONE, lambda x: 8 <= len(digits(x)) <= 15),
    "iban": ibans,
    "ssn": matches(_SSN, lambda x: True),
    "secret": secrets,
}


def score(text: str, kind: str, start: int, end: int) -> float:
    """How likely a proposed span is personal data, by the words around it."""
    if kind in BASE:
        return 1.0
    around = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
    return _START[kind] + 0.3 * bool(_FOR[kind].search(around)) - 0.3 * bool(_AGAINST.search(around))


def find(text: str) -> list[dict]:
    """All reported spans of a text, by kind and then start."""
    spans = ((kind, *span) for kind in BASE + SCORED for span in FINDERS[kind](text))
    scored = ({"kind": k, "start": a, "end": b, "score": score(text, k, a, b)} for k, a, b in spans)
    return [span for span in scored if span["score"] >= THRESHOLD]


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the spans (kind, start, end, score) of every document."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.blocks(batches):
            found = [find(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(found, pa.list_(span))})

    return common.texts(docs, id_col, text_col).mapInArrow(
        search, "doc_id long, spans array<struct<kind string, start long, end long, score double>>")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the personal data of each kind in every document and list where it stands."""
    def listed(spans: Column) -> Column:
        return common.joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return find_spans(common.table(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of(*BASE)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
