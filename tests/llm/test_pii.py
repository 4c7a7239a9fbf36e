"""Tests for PII detection against a regex baseline. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from duecast.llm import queries
from duecast.llm.pii import find_pii
from tests.llm.support import documents, load_sample_texts, with_extra_columns
from tests.support import executed_plan, values


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number: str) -> bool:
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


BASELINE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def find_baseline_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts) -> list[list]:
    return [row.pii for row in sorted(find_pii(documents(spark, texts)).collect())]


def test_query_matches_regex_baseline_on_sample_data(spark, folders):
    expected = []
    for doc_id, text in load_sample_texts(folders["sf0.01"]).items():
        spans = find_baseline_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASELINE_PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = queries.personal_data(spark, folders["sf0.01"]).drop("max_score")
    assert values(result_df) == expected and any(row[-1] for row in expected)
    assert not re.search("Exchange|Python|Arrow", executed_plan(result_df))


def test_offsets_match_baseline_for_adjacent_and_malformed_candidates(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "a@b.c",
            "_",
            "@",
            ".",
            "-",
            " ",
            "\n",
            "🙂",
            "é",
            "x",
            "+",
            "(",
            "7",
            "0",
            "version ",
        ),
        *("10.0.0.255", "1.2.3.256", "0000000000001.2.3.4", "99999999999.1.1.1"),
        *("4111111111111111", "4111 1111-1111 1112", "+1 (555) 010-9999", "+49 30"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in BASELINE_PII_RULES
        ] == find_baseline_spans(text)
        assert all(text[span.start : span.end] == span.value for span in spans)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 AND MORE": [("iban", 0.9)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "378282246310005": [],
        "Amex 378282246310005": [("short_card", 0.6)],
        "Amex 378282246310006": [],
        "part 212-555-0147": [],
        "(212) 555-0147 is my phone": [("local_phone", 0.6)],
        "call +1 (212) 555-0147": [("phone", 1.0)],
        "SSN 123-45-6789, not 666-45-6789": [("ssn", 0.7)],
        "SSN" + " " * 60 + "123-45-6789": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "the ship 1.2.3.4": [("ip", 0.7)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_handles_long_candidates_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " a@b.c",
        "1 " * 250_000,
        "x@y" + ".z" * 250_000,
        "é a@b.c" * 30_000,
    ]
    letter_spans, digit_spans, domain_spans, repeated_spans = collect_pii_spans(
        spark, texts
    )
    assert [span[:3] for span in letter_spans] == [
        ("email", 500_001, 500_006)
    ] and digit_spans == []
    assert [span[:3] for span in domain_spans] == [("email", 0, 500_003)]
    assert [span.start for span in repeated_spans] == list(range(2, 210_000, 7))


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [None, "", *[{"doc_id": None, "text": "a@b.c"}] * 2]
    result_df = find_pii(with_extra_columns(documents(spark, rows), "pii", "kind", "x"))
    assert [(len(row.pii), row.kind) for row in result_df.collect()] == [
        (n_spans, "my kind") for n_spans in (0, 0, 1, 1)
    ]
    assert find_pii(documents(spark, [])).count() == 0
