"""Detect personally identifiable information (PII) with validated regexes, and a skip-chain CRF for unstructured PII.

The model propagates labels between mentions of the same token in a document, so a name or key identified by context
once can also be detected where that context is missing, regardless of case or length. The weight of these links
relative to a mention's own features is learned from the training examples. Tagging is a scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import merge_spans, make_text_udf
from starcast.llm.pii_patterns import Span, add_spans, formal_spans, find_weak_spans
from starcast.llm.skip_chain import SkipChainCrf
from starcast.llm.texts import as_strings
from starcast.llm.token_graph import TokenGraph
from starcast.operators.ordering import top_k_per_group

EXAMPLES_PER_KIND = 60
EXCERPT_CHARS = 600
MAX_GAP_IN_SPAN = 2
SLICE_BYTES = 1 << 17
SPANS_TYPE = "array<struct<kind string, start long, end long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Tagger:
    """A fitted PII tagger. Label 0 means no PII, and labels from 1 upwards map to ``kinds``."""

    kinds: Sequence[str]
    model: SkipChainCrf

    @classmethod
    def fit(cls, texts: list[str], spans: list[list[Span]]) -> "Tagger":
        """Train on in-memory texts. Each token is labelled with the kind of the span it starts in."""
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        graph = TokenGraph.of(texts)
        labels = np.zeros(len(graph.text), np.intp)
        token_offsets = np.searchsorted(graph.text, np.arange(len(texts) + 1))
        for text_start, text_end, text_spans in zip(
            token_offsets, token_offsets[1:], spans, strict=False
        ):
            for span in text_spans:
                start, end = text_start + np.searchsorted(
                    graph.start[text_start:text_end], [span.start, span.end]
                )
                labels[start:end] = kinds.index(span.kind) + 1
        return cls(kinds, SkipChainCrf.fit(graph, labels, len(kinds) + 1))

    def model_spans(self, texts: list[str]) -> list[list[Span]]:
        """Predict spans for each text, merging nearby tokens whose most probable label is the same kind."""
        graph = TokenGraph.of(texts)
        beliefs = self.model.beliefs(graph)
        pii_indices = np.flatnonzero(beliefs[0] < beliefs.max(axis=0))
        spans_by_text = [[] for _ in texts]
        columns = (
            graph.text[pii_indices],
            beliefs[:, pii_indices].argmax(axis=0),
            graph.start[pii_indices],
            graph.end[pii_indices],
        )
        for text_index, label, start, end in zip(
            *(column.tolist() for column in columns), strict=True
        ):
            text_spans = spans_by_text[text_index]
            kind = self.kinds[label - 1]
            if (
                text_spans
                and text_spans[-1].kind == kind
                and start - text_spans[-1].end <= MAX_GAP_IN_SPAN
            ):
                start = text_spans.pop().start
            text_spans.append(Span(kind, start, end))
        return spans_by_text

    def tag(self, column: pa.Array) -> pa.Array:
        """Return a struct per text with ``formal_spans`` (regex matches) and ``spans`` (regex and model combined)."""
        texts = as_strings(column)
        structured_spans = [formal_spans(text) for text in texts]
        combined_spans = list(map(add_spans, structured_spans, self.model_spans(texts)))
        span_arrays = [
            pa.array(spans, SPANS_ARROW_TYPE)
            for spans in (structured_spans, combined_spans)
        ]
        return pa.StructArray.from_arrays(span_arrays, ["formal_spans", "spans"])


def _compute_weak_labels(texts: pa.Array) -> pa.Array:
    return pa.array(
        [find_weak_spans(text) for text in as_strings(texts)], SPANS_ARROW_TYPE
    )


def add_weak_labels(documents: DataFrame) -> DataFrame:
    """Return each ``text`` with ``spans`` from structured and context patterns, for training without manual labels."""
    return documents.select(
        "text", make_text_udf(_compute_weak_labels, SPANS_TYPE)("text").alias("spans")
    )


def train_tagger(
    labelled: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    excerpt_chars: int = EXCERPT_CHARS,
) -> Tagger:
    """Fit a tagger on a bounded, stratified sample of ``text`` and ``spans`` rows. Only kinds in the sample are learned.

    For each kind, the sample has up to ``examples_per_kind`` excerpts of ``excerpt_chars`` characters, each around a
    text's first span of that kind. Two strata of negative examples have the same limit: excerpts around the first digit
    of texts without spans, which cover non-PII numbers, and excerpts of texts with neither spans nor digits. Sampling is
    hash-based, so the model does not depend on row order or partitioning. Null texts are skipped, and null spans are
    treated as empty.
    """
    rows = labelled.filter(F.length("text") > 0).select(
        "text", F.coalesce("spans", F.array()).alias("spans")
    )
    rows = rows.withColumn("kind", F.explode_outer(F.array_distinct("spans.kind")))
    first_start = F.array_min(
        F.filter("spans", lambda span: span.kind == F.col("kind"))["start"]
    )
    rows = rows.withColumn(
        "focus", F.coalesce(first_start + 1, F.regexp_instr("text", F.lit("[0-9]")))
    )
    rows = rows.withColumn(
        "at", F.greatest(F.col("focus") - excerpt_chars // 3, F.lit(0))
    )
    offset = F.col("at")
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span.end > offset) & (span.start < offset + excerpt_chars),
    )
    shifted_spans = F.transform(
        overlapping_spans,
        lambda span: F.struct(span.kind, span.start - offset, span.end - offset),
    )
    stratum = F.struct("kind", F.col("focus") > 0).alias("stratum")
    excerpts = rows.select(
        stratum,
        F.substring("text", offset + 1, excerpt_chars).alias("text"),
        shifted_spans.alias("spans"),
    )
    sample = top_k_per_group(
        excerpts, ["stratum"], [F.xxhash64("text", "spans")], examples_per_kind
    ).collect()
    examples = sorted((row.text, [Span(*span) for span in row.spans]) for row in sample)
    return Tagger.fit([text for text, _ in examples], [spans for _, spans in examples])


def _tags_column(tagger: Tagger) -> Column:
    return make_text_udf(
        tagger.tag, f"formal_spans {SPANS_TYPE}, spans {SPANS_TYPE}", SLICE_BYTES
    )("text").alias("tags")


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id``, ``formal_spans`` and ``spans``.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. ``formal_spans`` holds structured PII:
    email addresses, IP addresses, card numbers that pass the Luhn check, and phone numbers. These may overlap, and are
    sorted by start and then by kind in that order. ``spans`` holds all of them, plus each model span that overlaps none.

    Null or empty text has no spans, and long texts are not truncated. Ties between labels go to the non-PII label, then
    to the first kind by name. Rows are tagged independently, regardless of ``doc_id``. Other columns are ignored, and
    empty input produces empty output.
    """
    return documents.select("doc_id", _tags_column(tagger)).select("doc_id", "tags.*")


def redact(documents: DataFrame, tagger: Tagger, mask: str = "[redacted]") -> DataFrame:
    """Replace each contiguous run of PII in ``text`` with ``mask``, preserving all other columns. Null texts stay null."""
    tagged = documents.select(F.struct("*").alias("row"), _tags_column(tagger))
    bounds = tagged.select(
        "row",
        *[F.sort_array(f"tags.spans.{name}").alias(name) for name in ("start", "end")],
    )
    merged = bounds.select("row", merge_spans("start", "end").alias("runs"))
    text = F.col("row.text")
    starts = F.array_prepend("runs.end", F.lit(0).cast("long"))
    ends = F.array_append("runs.start", F.length(text).cast("long"))
    masked = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        mask,
    )
    return merged.select(
        F.col("row").withField("text", F.when(text.isNotNull(), masked)).alias("row")
    ).select("row.*")
