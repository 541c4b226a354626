"""Information-theoretic sanitisation of personal data.

Masking an address is not enough if the surrounding words identify its owner. A term's *disclosure*
of a protected entity is their pointwise mutual information divided by the entity's information
content: 0 if they are independent, and 1 if the term alone implies the entity. It is estimated from
their co-occurrence in the corpus. Terms with high disclosure are generalised or removed everywhere,
including in documents that do not mention the entity.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import build_list_array, map_text_batches
from candleflow.llm.bloom import build_bloom_filter
from candleflow.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    canonicalise_identifier,
    find_identifiers,
)
from candleflow.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    TokenizedTexts,
    distinct_per_group,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import checkpoint

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = """doc_id BIGINT, text STRING,
    spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and the disclosure thresholds for redacting related terms.

    Every email address, IP address, card and phone number is protected, as is each phrase in
    ``protected``. A term co-occurs with an entity if it appears within ``window`` words of it. The
    pair must co-occur in at least ``min_support`` documents, counting exact and near duplicates once.

    A disclosure of d raises an entity's probability from p to p ** (1 - d). By default, a term is
    therefore redacted if it raises the probability of an entity from 1 in 30 to more than 50%.
    """

    protected: tuple[str, ...] = ()
    generalise_from: float = 0.8
    remove_from: float = 0.99
    window: int = 10
    min_support: int = 3


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and redacted ``spans`` of the original text.

    An entity span has its identifier type or ``protected`` as its kind, and is replaced by that kind
    in brackets. A revealing term is either ``generalised`` (to ``[NAME]``, ``[NUMBER]`` or
    ``[WORD]``) or ``removed``. Spans use code point offsets, may overlap, and are sorted by start
    and then by kind in the order listed here. Null and empty texts yield an empty string and no
    spans. Duplicate rows do not add support.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    disclosure_maps = _build_disclosure_maps(docs, find_revealing_terms(docs, policy))

    def redact_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        spans = [[] for _ in texts]
        for row, entities in _find_entities(batch["text"], policy):
            spans[row] = entities
        for row, terms in enumerate(batch["terms"].to_pylist()):
            if terms:
                spans[row] += _find_term_spans(
                    texts[row], dict(terms), spans[row], policy
                )
            spans[row].sort(key=lambda span: span.start)
        return {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "text": list(map(_redact_spans, texts, spans)),
            "spans": pa.array(spans, _SPANS_TYPE),
        }

    docs_with_terms = join_lookup(
        docs, disclosure_maps, ["text_key"], "left", spread_by=["doc_id"]
    )
    return map_text_batches(docs_with_terms, redact_batch, _RESULT_SCHEMA)


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the hash of each ``term`` to redact, with its maximum ``disclosure``."""
    cooccurrence_counts = checkpoint(
        _find_cooccurrences(docs, policy)
        .groupBy("entity", "term", "family")
        .count()
        .groupBy("entity", "term")
        .agg(F.count("*").alias("support"), F.sum("count").alias("together"))
        .filter(F.col("support") >= policy.min_support)
    )
    mentions = cooccurrence_counts.filter(F.col("term").isNull()).select(
        "entity", F.col("support").alias("mentions")
    )
    pairs = cooccurrence_counts.filter(F.col("term").isNotNull())
    doc_frequencies = _compute_document_frequencies(
        docs, pairs.select("term").distinct()
    )
    pairs = join_lookup(pairs, mentions, ["entity"], spread_by=["term"])
    pairs = join_lookup(pairs, doc_frequencies, ["term"], spread_by=["entity"])

    term_only_count = F.col("documents") - F.col("together")
    prior = F.col("mentions") / max(docs.count(), 1)
    posterior = F.col("support") / (F.col("support") + term_only_count)
    disclosure = F.try_divide(F.log(posterior) - F.log(prior), -F.log(prior))
    return checkpoint(
        pairs.groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.generalise_from)
    )


def _find_entities(
    texts: pa.Array, policy: RedactionPolicy
) -> Iterator[tuple[int, list[Span]]]:
    """Yield the row index and entity spans of each text that mentions a protected entity."""
    phrases = sorted(filter(None, policy.protected), key=len, reverse=True)
    phrase_regex = re.compile(
        rf"(?<!\w)(?:{'|'.join(map(re.escape, phrases))})(?!\w)", re.IGNORECASE
    )
    is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    for row in np.flatnonzero(is_candidate | bool(phrases)).tolist():
        text = texts[row].as_py()
        spans = find_identifiers(text) if is_candidate[row] else []
        if phrases:
            spans += [
                Span("protected", *match.span())
                for match in phrase_regex.finditer(text)
            ]
        if spans:
            yield row, spans


def _find_cooccurrences(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per document, entity and nearby term, plus a null-term row for the mention."""

    def extract_contexts(batch: pa.RecordBatch) -> dict:
        spans_by_row = dict(_find_entities(batch["text"], policy))
        texts = batch["text"].take(pa.array(list(spans_by_row), pa.int64()))
        words = TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
        contexts: dict[tuple[int, str], set] = {}
        for row, (text, spans) in enumerate(
            zip(texts.to_pylist(), spans_by_row.values())
        ):
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts, ends = (positions[row_slice] for positions in words.spans)
            for span in spans:
                window_start = max(
                    np.searchsorted(ends, span.start, side="right") - policy.window, 0
                )
                window_end = np.searchsorted(starts, span.end) + policy.window
                terms = contexts.setdefault(
                    (row, canonicalise_identifier(text, span)), {None}
                )
                terms.update(words.hashes[row_slice][window_start:window_end].tolist())
        return {
            "entity": pa.array([entity for _, entity in contexts], pa.string()),
            "family": words.families()[[row for row, _ in contexts]],
            "terms": pa.array(
                [list(terms) for terms in contexts.values()], pa.list_(pa.int64())
            ),
        }

    schema = "entity STRING, family BIGINT, terms ARRAY<BIGINT>"
    return map_text_batches(docs.select("text"), extract_contexts, schema).select(
        F.xxhash64("entity").alias("entity"), "family", F.explode("terms").alias("term")
    )


def _find_candidate_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``term`` for each document's distinct words that are in ``terms``.

    Membership is tested with a Bloom filter, so the result may include false positives.
    """
    bloom_filter = build_bloom_filter(terms)

    def match_terms(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], PUNCTUATION_LOWERCASE_TABLE)
        is_candidate = bloom_filter.holds(words.hashes)
        rows, hashes = distinct_per_group(
            words.owner[is_candidate], words.hashes[is_candidate]
        )
        return {
            "text_key": batch["text_key"],
            "terms": build_list_array(rows, hashes, len(batch)),
        }

    keyed_docs = docs.select("text", F.xxhash64("text").alias("text_key"))
    return map_text_batches(
        keyed_docs, match_terms, "text_key BIGINT, terms ARRAY<BIGINT>"
    ).select("text_key", F.explode("terms").alias("term"))


def _compute_document_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    return (
        _find_candidate_terms(docs, terms)
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )


def _build_disclosure_maps(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Build a ``terms`` map from term to disclosure for each text that contains revealing terms."""
    candidates = _find_candidate_terms(docs, revealing_terms.select("term")).distinct()
    return (
        join_lookup(candidates, revealing_terms, ["term"], spread_by=["text_key"])
        .groupBy("text_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias(
                "terms"
            )
        )
    )


def _find_term_spans(
    text: str,
    disclosures: dict[int, float],
    entities: list[Span],
    policy: RedactionPolicy,
) -> list[Span]:
    """Return the spans of revealing terms, excluding those fully covered by entity spans."""
    entity_mask = np.zeros(len(text), bool)
    for entity in entities:
        entity_mask[entity.start : entity.end] = True
    words = TokenizedTexts(pa.array([text]), PUNCTUATION_LOWERCASE_TABLE)
    is_revealing = np.isin(words.hashes, list(disclosures))
    return [
        Span(
            "removed" if disclosures[term] >= policy.remove_from else "generalised",
            start,
            end,
        )
        for term, start, end in zip(
            *(arr[is_revealing].tolist() for arr in (words.hashes, *words.spans))
        )
        if not entity_mask[start:end].all()
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts += text[cursor : span.start], _get_placeholder(
                text[span.start], span.kind
            )
            cursor = span.end
    return "".join([*parts, text[cursor:]])


def _get_placeholder(first_char: str, kind: str) -> str:
    if kind == "generalised":
        kind = (
            "number"
            if first_char.isdigit()
            else "name" if first_char.isupper() else "word"
        )
    return "" if kind == "removed" else f"[{kind.upper()}]"
