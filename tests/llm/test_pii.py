"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time

import pytest

from rollbook.llm import jobs
from rollbook.llm.pii import PiiScanner, detect_pii, mask_spans, redact_pii
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, stored_rows
from tests.support.compare import assert_same_rows


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(digits(text)) <= 15,
    ),
}


def expected_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_spans_match_regex_reference_on_fuzzed_text():
    fragments = [*"@@..  --++()019aZ_%é😀İ\n:٣", "255", "256", "007", "1.2", "a@b.c"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 99"]
    rng = random.Random(0)
    scanner = PiiScanner()
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = expected_base_spans(text)
        assert [
            span for span in scanner.scan(text) if span.kind in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 Ann.Lee@mail.example.org.", "😀 <EMAIL>."),
        ("1.2.3.4.5 but not 999.2.3.4.5", "<IP>.5 but not 999.2.3.4.5"),
        ("(see HTTPS://example.org/u/ann?x=1).", "(see <URL>)."),
        ("http://ann:pw@10.0.0.1/a and mailto:a@b.cd", "<URL> and <URL>"),
        ("http:// and hotel:5.0", "http:// and hotel:5.0"),
        (
            "from 2001:db8::8a2e:7334, not std::vec at 10:30:15",
            "from <IPV6>, not std::vec at 10:30:15",
        ),
        ("ask @ann_lee, not me@home or @ 5", "ask <HANDLE>, not me@home or @ 5"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 is mine", "IBAN: <IBAN> is mine"),
        ("IBAN GB83WEST12345698765432", "IBAN GB83WEST12345698765432"),
        ("SSN 123-45-6789, SSN 000-45-6789", "SSN <SSN>, SSN 000-45-6789"),
        ("Account no. 1234-5678; account 12", "Account no. <ACCOUNT>; account 12"),
        (
            'api_token = "9f8e7d6c5b4a" and password: required',
            'api_token = "<SECRET>" and password: required',
        ),
    ],
)
def test_span_boundaries_and_validation(text, masked):
    assert mask_spans(text, PiiScanner().scan(text)) == masked


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "@",
        "a@",
        "1.",
        "+1 ",
        ":",
        "token=",
        "http://",
        "account 1",
        "iban aa11",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner().scan(unit * (200_000 // len(unit)) + "@")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_documents(spark, odd_docs, no_docs):
    assert [row.spans for row in detect_pii(odd_docs).select("spans").collect()] == [
        []
    ] * len(EDGE_CASE_DOCUMENTS)
    assert_same_rows(redact_pii(odd_docs), odd_docs)
    assert detect_pii(no_docs).isEmpty() and redact_pii(no_docs).isEmpty()
    long_doc_df = documents(spark, ["😀 " * 500_000 + "a@b.cd"])
    assert detect_pii(long_doc_df).first().spans == [("email", 1_000_000, 1_000_006)]
    assert redact_pii(long_doc_df).first().text.endswith("😀 <EMAIL>")


def test_job_reports_base_span_counts_and_digest(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.pii_report(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in stored_rows(sample_dir):
        expected_spans = [
            ":".join(map(str, span)) for span in expected_base_spans(text)
        ]
        counts = [
            sum(span.startswith(f"{kind}:") for span in expected_spans)
            for kind in PATTERNS
        ]
        assert list(rows_by_id[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))
    assert any("secret:" in row.spans for row in rows_by_id.values())
