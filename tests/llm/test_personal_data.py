"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, edge_case_rows, read_rows
from tests.support import assert_same_rows
from tonnecast.llm import queries
from tonnecast.llm.personal_data import (
    BASE_KINDS,
    RECOGNIZERS,
    find_personal_data,
    redact,
    detect_spans,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

CASES = {
    "😀 mail a@b.cd_e@f.gh now": "😀 mail [EMAIL][EMAIL] now",
    "10.0.0.255 but not 10.0.0.256": "[IP] but not 10.0.0.256",
    "4111 1111 1111 1111 and 4111111111111112": "[CARD] and 4111111111111112",
    "+1 (202) 555-0142, +1 23": "[PHONE], +1 23",
    "to GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33": "to [IBAN], not GB82 WEST 1234 5698 7654 33",
    "BE68 5390 0754 7034 ASAP": "[IBAN] ASAP",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "part 078-05-1120": "part 078-05-1120",
    "sécurité sociale 1 84 07 75 123 456 57": "sécurité sociale [NIR]",
    "12345678Z or 12345678A": "[DNI] or 12345678A",
    "order 12345678Z": "order 12345678Z",
    "from 2001:db8::8a2e:370:7334 at 12:30:45 in std::vector": "from [IPV6] at 12:30:45 in std::vector",
    "visa 4111 1111 1111 1111 12 27": "visa [CARD_AMONG_DIGITS] 12 27",
    "paid 4111 1111 1111 1111 12 27": "paid [CARD_AMONG_DIGITS] 12 27",
    "in 2024 4111 1111 1111 1111": "in 2024 [CARD_AMONG_DIGITS]",
    "order 4111 1111 1111 1111 12 27": "order 4111 1111 1111 1111 12 27",
    "voici 1 84 07 75 123 456 57": "voici [NIR]",
    "invoice 1 84 07 75 123 456 57": "invoice 1 84 07 75 123 456 57",
    "call (202) 555-0142": "call [LOCAL_PHONE]",
    "tel 0199001234": "tel [LOCAL_PHONE]",
    "item 202-555-0142": "item 202-555-0142",
    "root@10.0.0.1 logged in": "[EMAIL] logged in",
}


def base_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in candidate if char.isdigit()]
        luhn = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_embedded_card_numbers(text: str) -> list[tuple]:
    """Return spans of 16-digit numbers that are valid cards in isolation but not covered by a base span."""
    candidates = (
        match.span()
        for match in re.finditer(r"\b[2-6][0-9]{15}\b", text)
        if base_spans(match[0])
    )
    return [
        ("card_among_digits", start, end)
        for start, end in candidates
        if not any(
            base_start <= start and end <= base_end
            for _, base_start, base_end in base_spans(text)
        )
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.._+- (0é٣",
                "@b.c",
                "1.",
                "255",
                "256",
                "+1",
                "0000",
                "4111111111111111",
            ]
        )
    )
)
@example(["0", "255", "0", "0", "255"])
def test_base_spans_match_reference_and_hint_prefilter_drops_no_spans(parts):
    text = "".join(parts)
    spans = list(detect_spans(text, RECOGNIZERS, 0.0))
    assert [span[:3] for span in spans if span[0] in BASE_KINDS] == base_spans(text)
    assert (
        list(
            detect_spans(
                text,
                [
                    recognizer
                    for recognizer in RECOGNIZERS
                    if re.search(recognizer.hint, text)
                ],
                0.0,
            )
        )
        == spans
    )


def test_redaction_uses_checksums_and_context(spark):
    redacted_df = redact(
        find_personal_data(create_documents_df(spark, list(enumerate(CASES))))
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        CASES.values()
    )


@pytest.mark.parametrize(
    "before, score",
    [("", 0.6), ("server ", 0.9), ("version ", 0.3), ("host" + " " * 50, 0.6)],
)
def test_context_words_adjust_score_without_dropping_base_spans(before, score):
    assert [
        (kind, actual)
        for kind, *_, actual in detect_spans(before + "1.2.3.4", RECOGNIZERS, 0.5)
    ] == [("ip", score)]


def test_redacts_edge_cases_and_long_runs_in_linear_time(spark):
    runs = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1.1.1",
        "@a.b " * 100_000,
        "+1" * 100_000,
        "a:" * 200_000,
    ]
    rows = edge_case_rows() + [(100 + n, f"{run} x@y.zz") for n, run in enumerate(runs)]
    detected_df = find_personal_data(create_documents_df(spark, rows))
    expected = [
        (doc_id, text and text.replace("x@y.zz", "[EMAIL]"), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(redact(detected_df).select("doc_id", "text", "row"), expected)


def test_personal_data_query_matches_reference_patterns(spark, sample_data):
    expected = []
    for row in read_rows(sample_data, "documents"):
        spans = base_spans(row["text"] or "")
        serialized_base = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        serialized_all = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in spans
            + find_embedded_card_numbers(row["text"] or "")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_base.encode()).hexdigest(),
                serialized_all,
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, sample_data).drop("top_score"), expected
    )
