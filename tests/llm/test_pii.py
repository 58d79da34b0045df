"""All addresses, numbers and keys here are made up for the tests."""

import hashlib
import random
import re

from riskloom.llm import checksums
from riskloom.llm.pii import find_personal_data, redact
from riskloom.llm.queries import personal_data
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpus import collect_by_id, make_documents, get_physical_plan


def passes_luhn(text):
    digits = re.sub(r"\D", "", text)
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    rows_by_id = collect_by_id(
        find_personal_data(make_documents(spark, enumerate(texts)))
    )
    return [rows_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_base_spans_match_reference_patterns_on_fuzzed_text(spark):
    rng = random.Random(3)
    fragments = [
        *"@@..-_+ ()1a😀",
        "0",
        "25",
        "256",
        "0007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    actual = [
        [(span.kind, span.start, span.end) for span in spans if span.base]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_additional_spans_are_validated_by_checksum_and_context(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Pay GB83 WEST 1234 5698 7654 32 now": [],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "SSN: 219-09-9999": [("ssn", "219-09-9999")],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "routing 123456780": [("routing", "123456780")],
        "routing 123456781": [],
        "Call (202) 555-0143": [("phone", "(202) 555-0143")],
        "Call +1 202 555 0143": [("phone", "+1 202 555 0143")],
        "Visa 4111 1111 1111 1111 12 27": [("card", "4111 1111 1111 1111")],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334")
        ],
        'token = "0123456789abcdef0123456789"': [
            ("secret", "0123456789abcdef0123456789")
        ],
        "commit 0123456789abcdef0123456789": [],
    }
    actual = zip(cases, detect_spans(spark, list(cases)))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in actual
    } == cases


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    spans = detect_spans(
        spark, ["server 192.0.2.1", "see 192.0.2.1", "version 192.0.2.1"]
    )
    assert [span.score for (span,) in spans] == [0.9, 0.6, 0.3]


def test_long_repetitive_text_is_fully_scanned_in_linear_time(spark):
    texts = [
        filler * 300_000 + " : ann@example.org"
        for filler in ("a", "7", "1 ", "@", "A1", "a:")
    ]
    assert [
        [(span.kind, span.end) for span in spans]
        for spans in detect_spans(spark, texts)
    ] == [[("email", len(text))] for text in texts]
    assert checksums.is_ipv4("0" * 5000 + "1.2.3.4") and not checksums.is_ipv4(
        "9" * 5000 + ".2.3.4"
    )


def test_redaction_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é ann@192.0.2.1 é"),
        (3, "+44 20 7946 0000"),
        (3, "+44 20 7946 0000"),
    ]
    redacted_df = redact(
        find_personal_data(make_documents(spark, rows, "spans", "input_0"))
    )
    assert sorted(row.text for row in redacted_df.collect()) == [
        "",
        "",
        "<PHONE>",
        "<PHONE>",
        "é <EMAIL> é",
    ]
    assert redacted_df.columns == [
        "doc_id",
        "text",
        "spans",
        "input_0",
    ] and "Exchange" not in get_physical_plan(redacted_df)
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_query_hashes_and_counts_base_spans(spark, small_data):
    actual = collect_by_id(personal_data(spark, small_data))
    for doc_id, document in collect_by_id(
        read_corpus_table(spark, small_data, "documents")
    ).items():
        spans = reference_spans(document.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            actual[doc_id][f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_RULES
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
