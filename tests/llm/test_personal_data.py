"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from reelwise.llm import queries
from reelwise.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.support import (
    assert_native_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_matches_reference_regexes(spark, corpus):
    expected = []
    for doc_id, text in corpus.documents.select("doc_id", "text").collect():
        spans = find_reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    result = queries.personal_data_spans(spark, corpus.folder)
    assert_same_rows(result, expected)
    assert_native_plan(result)


def test_fuzzed_and_edge_case_rows_match_reference_regexes(frame):
    fragments = ["a@b.c", "_d", "@", ".", "-", " ", "🙂", "1.2.3.4", "256", "0007"]
    fragments += ["+1 (555) ", "010-9999", "4111 1111 1111 1111"]
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(fragments, k=8))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "x@y.z"),
        (None, "-"),
        (0, "1.1.1.1"),
        rows[1],
    ]
    documents = with_conflicting_columns(
        frame(rows), "spans", "document", "row", "kind"
    )
    result = find_personal_data(documents, BootstrapConfig(min_support=1_000))
    assert {span[0] for _, text in rows for span in find_reference_spans(text)} == set(
        REFERENCE_RULES
    )
    expected = [(doc_id, find_reference_spans(text), "extra") for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "spans", "row"), expected)


def test_bootstrapping_discovers_new_values_and_patterns_from_seeds(
    frame, tight_limits
):
    seeds = [
        f"{generate_text(n, 5)} call me on +1 202 555 01{n:02} today" for n in range(30)
    ]
    first_pass = [f"Call me on: 555-02{n:02}, today" for n in range(6)]
    second_pass = [f"{generate_text(n, 3)} desk line 555-02{n:02}" for n in range(7)]
    generic_contexts = [
        f"the +1 202 555 03{n:02} or the other on the next, on and on"
        for n in range(20)
    ]
    negatives = ["the 555-0999 model", "call me on Monday", "built on 2020-01-01"]
    texts = [*seeds, *first_pass, *second_pass, *generic_contexts, *negatives]
    result = find_personal_data(
        frame(enumerate(texts)), BootstrapConfig(passes=2, min_confidence=0.55)
    )
    identifiers = [
        row.text[span.start : span.end]
        for row in result.collect()
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert sorted(identifiers) == sorted(
        f"555-02{n:02}" for n in [*range(6), *range(7)]
    )


def test_redact_handles_overlapping_spans_and_long_texts(frame):
    long_text = f"{'a' * 200_000} {'7' * 200_000} {'1 ' * 50_000}x@{'b.' * 50_000}c"
    cases = [
        (None, None),
        ("", ""),
        ("version 4.0", "version 4.0"),
        ("🙂 a@b.co, 10.0.0.1!", "🙂 [EMAIL], [IP]!"),
        ("a@1.2.3.4.net and 4111-1111-1111-1111", "[EMAIL] and [CARD]"),
        (long_text, long_text[: long_text.index("x@")] + "[EMAIL]"),
        ("é a@b.c" * 3_000, "é [EMAIL]" * 3_000),
    ]
    documents = frame((n, text) for n, (text, _) in enumerate(cases))
    redacted = redact(with_conflicting_columns(documents, "spans", "row"))
    assert sorted(redacted.collect()) == [
        (n, c[1], "extra", "extra") for n, c in enumerate(cases)
    ]
    assert_native_plan(redacted)


def test_empty_corpus_returns_no_rows(frame):
    assert find_personal_data(frame([])).collect() == []
