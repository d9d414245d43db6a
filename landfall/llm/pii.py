"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A conditional random field (CRF) over word shapes,
trained on a small labeled dataset, adds what they miss: national phone formats, obfuscated
addresses, and numbers that a greedy regex merges with adjacent ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from landfall.functions.frames import prevent_reevaluation
from landfall.llm.batches import RaggedArray, map_texts
from landfall.llm.crf import OUTSIDE_TAG, LinearChainCRF, fit_crf
from landfall.llm.expressions import text_or_empty
from landfall.llm.word_shapes import N_FEATURES, TokenSequence

PII_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000

_SPANS_TYPE = "array<struct<kind string, start long, end long, is_base boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "is_base": pa.bool_(),
}
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span ``[start, end)`` in code points. Base spans are those matched by a regex."""

    kind: str
    start: int
    end: int
    is_base: bool


class _ValidatedPattern:
    """Finds leftmost non-overlapping regex matches and drops those that fail validation.

    ``run`` is the character class that a match starts with. If matching fails at the start of a run
    of these characters, it also fails later in the run, so skipping the rest keeps search linear.
    """

    def __init__(
        self, pattern: str, run: str, validator: Callable[[str], bool]
    ) -> None:
        self._anywhere = re.compile(pattern)
        self._at_run_start = re.compile(f"(?<!{run}){pattern}" if run else pattern)
        self._accepts = validator

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._anywhere.match(text, pos) or self._at_run_start.search(
            text, pos
        ):
            pos = match.end()
            if self._accepts(match[0]):
                yield match.span()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", match)]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def is_card_number(match: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": _ValidatedPattern(
        _EMAIL_LOCAL_CHARS + r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
        bool,
    ),
    "ip": _ValidatedPattern(r"[0-9]+(?:\.[0-9]+){3}", "[0-9]", _is_ip_address),
    "card": _ValidatedPattern(r"[0-9](?:[ -]?[0-9])+", "", is_card_number),
    "phone": _ValidatedPattern(r"\+[0-9][ ().0-9-]+[0-9]", "", _is_phone),
}

# Validate CRF spans for properties that word shapes cannot capture, such as checksums.
_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(r"@|[\[(]at[\])]", re.IGNORECASE).search,
    "ip": _is_ip_address,
    "card": is_card_number,
    "phone": lambda match: 9 <= len(_DIGIT.findall(match)) <= 15,
}


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. Tag ``2k + 1`` begins a span of kind ``k``; ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    chain: LinearChainCRF

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans and any CRF spans not contained in one, sorted by start."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        spans_by_row = list(map(_find_base_spans, decoded))
        for row, span in self._tagged_spans(RaggedArray.of_bytes(texts)):
            if _VALIDATORS.get(span.kind, bool)(decoded[row][span.start : span.end]):
                spans_by_row[row].append(span)
        return [
            sorted(
                _drop_covered_spans(spans),
                key=lambda span: (span.start, self.kinds.index(span.kind)),
            )
            for spans in spans_by_row
        ]

    def _tagged_spans(self, texts: RaggedArray) -> Iterator[tuple[int, Span]]:
        tokens = TokenSequence.of(texts)
        tags = self.chain.decode(self.chain.emissions(tokens.features()), tokens.is_gap)
        positions = np.flatnonzero(tags != OUTSIDE_TAG)
        kinds, is_inside_tag = np.divmod(tags[positions] - 1, 2)
        can_extend = (np.diff(positions, prepend=-2) == 1) & (
            np.diff(kinds, prepend=-1) == 0
        )
        is_span_start = ~(can_extend & (is_inside_tag == 1))
        starts = tokens.starts[np.searchsorted(tokens.places, positions[is_span_start])]
        ends = tokens.ends[
            np.searchsorted(tokens.places, positions[np.roll(is_span_start, -1)])
        ]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        continuation_bytes = np.flatnonzero(texts.values >> 6 == 2)
        row_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (texts.offsets[rows], starts, ends)
        )
        for row, kind, start, end in zip(
            rows, kinds[is_span_start], starts - row_starts, ends - row_starts
        ):
            yield row, Span(self.kinds[kind], int(start), int(end), False)


def train_pii_tagger(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PiiTagger:
    """Train a tagger on at most ``max_examples`` short texts, sampled by hash.

    ``examples`` has ``text`` and ``spans``, a list of ``kind``, ``start`` and ``end`` in code
    points. Kinds not in ``PII_KINDS`` are also learned. Null text is treated as empty, a null list
    means no PII, and spans with a null field are ignored. With no examples, only the regexes match.
    """
    rows = examples.select(text_or_empty("text").alias("text"), "spans")
    rows = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    labeled_spans = [
        (row_idx, row.text, span)
        for row_idx, row in enumerate(rows)
        for span in filter(None, row.spans or ())
        if None not in (span.kind, span.start, span.end)
    ]
    kinds = (
        *PII_KINDS,
        *sorted({span.kind for _, _, span in labeled_spans} - set(PII_KINDS)),
    )
    texts = RaggedArray.of_bytes(pa.array([row.text for row in rows], pa.string()))
    tokens = TokenSequence.of(texts)
    tags = np.full(len(tokens.shapes), OUTSIDE_TAG)
    for row_idx, text, span in labeled_spans:
        bounds = [
            texts.offsets[row_idx] + len(text[:i].encode())
            for i in (span.start, span.end)
        ]
        positions = tokens.places[slice(*np.searchsorted(tokens.starts, bounds))]
        tags[positions] = 2 * kinds.index(span.kind) + 2
        tags[positions[:1]] -= 1
    shape = (N_FEATURES, 2 * len(kinds) + 1)
    features = np.array(list(tokens.features()))
    return PiiTagger(kinds, fit_crf(features, tags, tokens.is_gap, shape))


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add or replace ``pii``, listing every ``Span`` in ``text``, sorted by start and then kind.

    Spans of different kinds may overlap, as may a base span and a longer CRF span. Null or empty
    text has no spans. All rows are preserved, including duplicates, and no shuffle is needed.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.spans(texts), pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "pii", prevent_reevaluation(map_texts("text", find_spans, _SPANS_TYPE))
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace the spans ``find_pii`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder, using the first span's kind. Null text stays null,
    and all rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = tagger.spans(texts)
        return pa.array(map(_redact_spans, texts.to_pylist(), spans), pa.string())

    return docs.withColumn(
        "text", coalesce(map_texts("text", redact_batch, "string"), "text")
    )


def _find_base_spans(text: str) -> list[Span]:
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * bool(
        _DIGIT.search(text)
    )
    return [
        Span(kind, *span, True)
        for kind in kinds
        for span in _PATTERNS[kind].spans(text)
    ]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_base_end = 0
    for span in sorted(spans, key=lambda span: (span.start, not span.is_base)):
        if span.is_base:
            max_base_end = max(max_base_end, span.end)
        if span.is_base or span.end > max_base_end:
            yield span


def _redact_spans(content: bytes, spans: list[Span]) -> str | None:
    """Return the text with spans replaced by placeholders, or ``None`` if there are no spans."""
    if not spans:
        return None
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
