"""PII detection and redaction: regexes find candidate spans, validators filter them, and context words adjust scores."""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm import checksums
from riskloom.llm.batches import append_columns, to_valid_utf8

SPANS_TYPE = (
    "array<struct<kind:string, start:int, end:int, score:double, base:boolean>>"
)

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "build checksum commit hash invoice isbn order release serial sku version".split()
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. Those that ``validator`` rejects are dropped
    without a retry. ``hint`` is a cheap RE2 prefilter that must match every text containing a match. Spans from a
    ``base`` recognizer are kept regardless of score.
    """

    kind: str
    pattern: str
    hint: str
    validator: Callable[[str], bool]
    score: float
    context: str
    base: bool = False

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span()
            for match in re.finditer(self.pattern, text)
            if self.validator(match[0])
        )

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.confirmed(text):
            context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
            context_words = set(_WORD.findall(context_text.lower()))
            evidence = bool(context_words.intersection(self.context.split())) - bool(
                context_words & NON_PII_CONTEXT_WORDS
            )
            score = min(max(self.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0)
            yield Span(self.kind, start, end, round(score, 6), self.base)


class _EmailRecognizer(Recognizer):
    """Matches from the @ and extends backwards over the local part, to keep runtime linear on long runs of letters."""

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        min_start = 0
        for domain in re.finditer(self.pattern, text):
            start = min_start + len(
                text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
            )
            if start < domain.start():
                yield start, domain.end()
            min_start = domain.end() if start < domain.start() else domain.start()


class _GroupedRecognizer(Recognizer):
    """Detects identifiers written in space-separated groups.

    The pattern may also match short words after the identifier, so trailing groups are trimmed until it validates.
    """

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        pattern, position = re.compile(self.pattern), 0
        while match := pattern.search(text, position):
            candidate = match[0]
            while candidate and not self.validator(candidate):
                candidate = candidate.rpartition(" ")[0]
            if candidate:
                yield match.start(), match.start() + len(candidate)
            position = match.start() + max(len(candidate), 1)


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip login server"

RECOGNIZERS = (
    _EmailRecognizer(
        kind="email",
        pattern=r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        hint="@",
        validator=bool,
        score=0.8,
        context="contact correo courriel email mail mailto",
        base=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        validator=checksums.is_ipv4,
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        hint=r"(?:[0-9][ -]?){13}",
        validator=checksums.is_card_number,
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        validator=checksums.is_phone_number,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        base=True,
    ),
    _GroupedRecognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        validator=checksums.is_iban,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
    ),
    # Catches a card number followed by an expiry date or another number, which fails validation as one digit sequence.
    Recognizer(
        kind="card",
        pattern=r"\b[2-6][0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        hint=r"(?:[0-9]{4}[ .-]?){4}",
        validator=checksums.is_card_number,
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        validator=checksums.is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="routing",
        pattern=r"\b[0-9]{9}\b",
        hint=r"[0-9]{9}",
        validator=checksums.is_routing_number,
        score=0.3,
        context="aba bank routing transit wire",
    ),
    # A phone number without a country code.
    Recognizer(
        kind="phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        hint=r"[0-9]{2}\)?[ ./)-][0-9]{2}",
        validator=checksums.is_phone_number,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        validator=checksums.is_ipv6,
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="secret",
        pattern=r"(?<![\w-])[A-Za-z0-9_-]{20,}+",
        hint=r"[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]",
        validator=checksums.is_random_looking,
        score=0.3,
        context="apikey bearer credential key passwd password secret token",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the PII detected in each full ``text``, sorted by kind (in recognizer order) and then by start.

    Spans from base recognizers are always kept, even if they overlap. Other spans must score at least ``min_score``
    and are dropped if spans from earlier recognizers fully cover them.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows get identical spans, and
    runtime is linear in text length. An existing ``spans`` column is replaced; other columns are preserved.
    """
    find_spans = partial(_find_spans_in_batch, recognizers, min_score)
    return append_columns(
        documents, find_spans, [to_valid_utf8()], f"spans {SPANS_TYPE}"
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with a placeholder for their kind, such as ``<EMAIL>``.

    Overlapping spans produce one placeholder. A null text becomes empty, and null spans leave the text unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> list[list[str]]:
        return [list(map(_redact_text, texts.to_pylist(), spans.to_pylist()))]

    return append_columns(
        documents, redact_batch, [to_valid_utf8(), col("spans")], "text string"
    )


def _find_spans_in_batch(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> list[list[list[Span]]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            candidates = recognizer.spans(texts[row].as_py())
            spans_by_row[row] += (
                span for span in candidates if span.base or span.score >= min_score
            )
    kinds = [recognizer.kind for recognizer in recognizers]
    return [
        [
            sorted(
                _drop_covered_spans(spans),
                key=lambda span: (kinds.index(span.kind), span.start),
            )
            for spans in spans_by_row
        ]
    ]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    covered = bytearray(max((span.end for span in spans), default=0))
    for span in spans:
        if span.base or 0 in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span


def _redact_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
