"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Standard formats are matched by regex and always reported. A semi-Markov conditional random field
(CRF) adds what the regexes miss, such as obfuscated addresses, national phone numbers and mistyped
card numbers. It scores whole candidate segments and predicts their boundaries and kinds jointly.

Null or empty text has no spans. The result depends only on the text, so duplicate rows get the same
result and IDs may be null. An empty table produces no rows but still yields a usable model.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import Batches, pieces
from auditloom.llm.corpus import sample_by_hash, select_texts
from auditloom.llm.pii_examples import generate_synthetic_examples
from auditloom.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from auditloom.llm.pii_segments import PII_HINT_REGEX, FEATURE_SLOTS, Tokens
from auditloom.llm.semi_markov import LabelledSegment, Segments, SemiMarkovCRF, fit_crf

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learnt": pa.bool_(),
        }
    )
)
_FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind string, start int, end int, learnt boolean>>,"
    " redacted string"
)

# Context for synthetic training examples: documents to sample, and words to take from each.
_PROSE_DOCUMENTS = 1000
_PROSE_WORDS = 20


def fit_segment_model(examples: Iterable[tuple[str, Sequence[Span]]]) -> SemiMarkovCRF:
    """Train the CRF on short annotated texts, skipping any with a span it cannot represent."""
    sequences = (_to_training_sequence(text, spans) for text, spans in examples)
    return fit_crf(
        [sequence for sequence in sequences if sequence], FEATURE_SLOTS, len(PII_KINDS)
    )


def bootstrap_segment_model(docs: DataFrame, n_examples: int = 4000) -> SemiMarkovCRF:
    """Train without annotations on `n_examples` synthetic lines, sampling context from `docs`."""
    sample_df = sample_by_hash(select_texts(docs), _PROSE_DOCUMENTS)
    words_col = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[^\s\d@(\[]{1,30}(?!\S)"), 0
    )
    rows = sample_df.select(F.slice(words_col, 1, _PROSE_WORDS)).collect()
    snippets = sorted(words for (words,) in rows if words)
    return fit_segment_model(generate_synthetic_examples(snippets, n_examples))


def detect_pii(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the `redacted` text (null if no PII) for each row.

    Spans are sorted by kind and start. Offsets are in code points and the end is exclusive.
    `learnt` flags spans added by the model.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def detect_partition(batches: Batches) -> Batches:
        crf = SemiMarkovCRF(*model_broadcast.value)
        for batch in pieces(batches):
            rows = np.flatnonzero(
                pc.match_substring_regex(batch["text"], PII_HINT_REGEX)
            )
            texts = batch["text"].take(rows).to_pylist()
            spans = [[] for _ in range(len(batch))]
            redacted = [None] * len(batch)
            for row, text, model_spans in zip(rows, texts, predict_spans(texts, crf)):
                spans[row] = _merge_spans(find_pattern_spans(text), model_spans)
                redacted[row] = _redact(text, spans[row]) if spans[row] else None
            columns = [
                batch["doc_id"],
                pa.array(spans, _SPANS_TYPE),
                pa.array(redacted, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "spans", "redacted"])

    return select_texts(docs).mapInArrow(detect_partition, _FINDINGS_SCHEMA)


def predict_spans(texts: Sequence[str], model: SemiMarkovCRF) -> list[list[Span]]:
    """Return the spans of the highest-scoring segmentation of each text."""
    tokens, spans = Tokens(texts), [[] for _ in texts]
    for start, end, label in model.decode(tokens.segments()):
        span = Span(
            PII_KINDS[label], int(tokens.start[start]), int(tokens.end[end - 1])
        )
        spans[tokens.text[start]].append(span)
    return spans


def _to_training_sequence(
    text: str, spans: Sequence[Span]
) -> tuple[Segments, list[LabelledSegment]] | None:
    tokens = Tokens([text])
    segment_batches = list(tokens.segments())
    if not segment_batches:
        return None
    segments = Segments(*map(np.concatenate, zip(*segment_batches)))
    starts = tokens.start[segments.starts]
    ends = tokens.end[segments.ends - 1]
    gold_segments = []
    for kind, start, end in spans:
        rows = np.flatnonzero((starts == start) & (ends == end))
        if not len(rows):
            return None
        gold_segments.append(
            (segments.starts[rows[0]], segments.ends[rows[0]], PII_KINDS.index(kind))
        )
    return segments, sorted(gold_segments)


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus the model spans not contained in any one of them."""
    intervals = sorted((span.start, span.end) for span in pattern_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    starts = [start for start, _ in intervals]
    added = (
        span
        for span in model_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    )
    spans = [(*span, False) for span in pattern_spans] + [
        (*span, True) for span in added
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace each span with a placeholder for its kind. Overlapping spans share the first one."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
