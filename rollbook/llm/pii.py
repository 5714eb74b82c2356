"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, digits, plus signs,
colons, URL schemes and keywords such as "IBAN". A small parser for each kind then expands the anchor to
the boundaries of a candidate and validates it. Each kind resumes after its last candidate, valid or
not, so scanning takes linear time on any input, and spans of the same kind never overlap.

==========  ==============================================================================
email       ``local@domain`` with a dot in the domain
ip          four dot-separated numbers, each at most 255
card        14 to 19 digits, with single spaces or hyphens, that pass the Luhn check
phone       a plus sign and 10 to 15 digits, with spaces, dots, hyphens and parentheses
ipv6        a valid IPv6 address with at least three groups
url         a scheme and a web, mail or telephone address, without trailing punctuation
handle      ``@name`` at the start of a word
iban        after "IBAN", an account number that passes the mod-97 check
ssn         after "SSN" or "social security", a structurally valid number
account     after "account" or "acct", 6 to 20 digits
secret      a value of at least 8 characters assigned to "password", "token" or similar
==========  ==============================================================================
"""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import iter_texts

_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Patterns for expanding an anchor. They assume ASCII-lowercased text and are matched only at the anchor.
_EMAIL_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9a-f:]*+")
_URL_BODY = re.compile(r"""[^\s<>"'`]*+""")
_HOST_OR_NUMBER = re.compile(r"[\w\[+].*[.:0-9]")
_HANDLE = re.compile(r"[a-z_][a-z0-9_]{1,29}+(?![\w@]|\.\w)")
_LABEL_SUFFIX = re.compile(r"(?: (?:number|num|no)\b)?[ .:#=]{1,4}+")
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_ASSIGNED_VALUE = re.compile(r"""["']? {0,4}[:=] {0,4}["']?([^\s"',;&]*+)""")


class Span(NamedTuple):
    """A PII match, with offsets in code points from the start of the text; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    start: int
    end: int
    valid: bool


class Anchor(NamedTuple):
    """An anchor's position in the text, with ``floor`` as the earliest allowed start of its candidate."""

    text: str
    start: int
    end: int
    floor: int

    def starts_word(self) -> bool:
        return not self.text[self.start - 1 : self.start].isalnum()

    def expand_left(self, allowed_chars: frozenset[str]) -> int:
        start = self.start
        while start > self.floor and self.text[start - 1] in allowed_chars:
            start -= 1
        return start

    def value_after_cue(self, pattern: re.Pattern) -> re.Match | None:
        label_suffix = self.starts_word() and _LABEL_SUFFIX.match(self.text, self.end)
        return pattern.match(self.text, label_suffix.end()) if label_suffix else None


def _extract_digits(match: re.Match) -> str:
    return "".join(_DIGITS.findall(match[0]))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _match_email(at: Anchor) -> Candidate | None:
    start = at.expand_left(_EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(at.text, at.end)
    return Candidate(start, domain.end(), True) if domain and start < at.start else None


def _match_ipv4(at: Anchor) -> Candidate:
    first_octet_end = _DIGITS.match(at.text, at.start).end()
    tail = _IPV4_TAIL.match(at.text, first_octet_end)
    if not tail:
        return Candidate(at.start, first_octet_end, False)
    octets = (octet.lstrip("0") for octet in at.text[at.start : tail.end()].split("."))
    return Candidate(
        at.start, tail.end(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _match_card(at: Anchor) -> Candidate:
    number = _GROUPED_DIGITS.match(at.text, at.start)
    digits = _extract_digits(number)
    return Candidate(*number.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _match_phone(at: Anchor) -> Candidate | None:
    number = _PHONE_NUMBER.match(at.text, at.end)
    return number and Candidate(
        at.start, number.end(), 10 <= len(_extract_digits(number)) <= 15
    )


def _match_ipv6(at: Anchor) -> Candidate:
    text = at.text
    start = at.expand_left(frozenset("0123456789abcdef"))
    end = _HEX_GROUPS.match(text, at.end).end()
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return Candidate(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return Candidate(start, end, False)
    return Candidate(start, end, True)


def _match_url(at: Anchor) -> Candidate:
    address = _URL_BODY.match(at.text, at.end)[0].rstrip(".,;:!?")
    if address.endswith(")") and "(" not in address:
        address = address.rstrip(").,;:!?")
    return Candidate(
        at.start,
        at.end + len(address),
        at.starts_word() and bool(_HOST_OR_NUMBER.match(address)),
    )


def _match_handle(at: Anchor) -> Candidate | None:
    name = _HANDLE.match(at.text, at.end)
    is_standalone = (
        at.starts_word() and at.text[at.start - 1 : at.start] not in _EMAIL_LOCAL_CHARS
    )
    return name and Candidate(at.start, name.end(), is_standalone)


def _match_iban(at: Anchor) -> Candidate | None:
    """Match the longest prefix of whole groups that passes mod-97, since other words may follow the number."""
    if not (match := at.value_after_cue(_IBAN)):
        return None
    groups = match[0].split(" ")
    while len("".join(groups)) >= 15:
        if _passes_mod_97("".join(groups)):
            return Candidate(match.start(), match.start() + len(" ".join(groups)), True)
        groups.pop()
    return None


def _match_ssn(at: Anchor) -> Candidate | None:
    number = at.value_after_cue(_SSN)
    return number and Candidate(*number.span(), True)


def _match_account(at: Anchor) -> Candidate | None:
    number = at.value_after_cue(_GROUPED_DIGITS)
    return number and Candidate(*number.span(), 6 <= len(_extract_digits(number)) <= 20)


def _match_secret(at: Anchor) -> Candidate | None:
    assignment = _ASSIGNED_VALUE.match(at.text, at.end)
    return assignment and Candidate(
        *assignment.span(1), len(assignment[1]) >= 8 and not assignment[1].isalpha()
    )


# Maps each PII kind to its parser and anchors. This order breaks ties between spans with the same start.
PII_DETECTORS: dict[
    str, tuple[Callable[[Anchor], Candidate | None], tuple[str, ...]]
] = {
    "email": (_match_email, ("@",)),
    "ip": (_match_ipv4, tuple("0123456789")),
    "card": (_match_card, tuple("0123456789")),
    "phone": (_match_phone, ("+",)),
    "ipv6": (_match_ipv6, (":",)),
    "url": (_match_url, ("http://", "https://", "ftp://", "ssh://", "mailto:", "tel:")),
    "handle": (_match_handle, ("@",)),
    "iban": (_match_iban, ("iban",)),
    "ssn": (_match_ssn, ("ssn", "social security")),
    "account": (_match_account, ("account", "acct")),
    "secret": (
        _match_secret,
        ("password", "passwd", "secret", "token", "api_key", "apikey", "access_key"),
    ),
}


class PiiScanner:
    """Scans text for PII spans of all supported kinds."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for kind, (parse, anchors) in PII_DETECTORS.items():
            for anchor in anchors:
                self._automaton.add_word(
                    anchor,
                    (*self._automaton.get(anchor, ()), (kind, parse, len(anchor))),
                )
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        # Lowercasing bytes affects only ASCII letters, so character offsets are preserved.
        text = text.encode().lower().decode()
        spans = []
        cursors = dict.fromkeys(PII_DETECTORS, 0)
        for last_index, parsers in self._automaton.iter(text):
            for kind, parse, length in parsers:
                start = last_index + 1 - length
                if start >= cursors[kind] and (
                    candidate := parse(
                        Anchor(text, start, last_index + 1, cursors[kind])
                    )
                ):
                    cursors[kind] = candidate.end
                    if candidate.valid:
                        spans.append(Span(kind, candidate.start, candidate.end))
        return sorted(
            spans, key=lambda span: (span.start, list(PII_DETECTORS).index(span.kind))
        )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and use the first span's kind."""
    parts, masked_end = [], 0
    for kind, start, end in spans:
        if start >= masked_end:
            parts += [text[masked_end:start], f"<{kind.upper()}>"]
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` ordered by start, then kind, without a shuffle.

    Null or empty text gives an empty array. Long texts are not truncated, duplicate rows are preserved,
    an existing ``spans`` column is overwritten, and empty input gives empty output.
    """

    @F.arrow_udf(_SPANS_DDL)
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(PiiScanner().scan, iter_texts(texts))), _SPANS_ARROW_TYPE
        )

    return docs.withColumn("spans", find_pii_spans("text"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with ``<KIND>`` placeholders. Null text stays null."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        return pa.array(
            [
                text and mask_spans(text, scanner.scan(text))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return docs.withColumn("text", redact_texts("text"))
