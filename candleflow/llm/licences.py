"""Licence detection using a positional inverted index of rare words.

Each template is indexed by the key-phrase words that are rarest in the corpus, along with their
positions in the template. Each occurrence of an indexed word in a document votes for a candidate
start position. Where all of a template's indexed words agree, its required key phrases are verified.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import build_list_array, map_text_batches
from candleflow.llm.licence_notices import NOTICES, LicenceTemplate
from candleflow.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    TokenizedTexts,
    distinct_per_group,
)

_NUM_INDEXED_WORDS = 2
_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, matches ARRAY<STRUCT<
    first_word: BIGINT, end_word: BIGINT, template: INT, label: STRING, score: DOUBLE>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = NOTICES,
    slack: int = 4,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and the best ``score`` for each row.

    Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. Each match holds the
    word range spanned by its key phrases, the template's index and label, and a score: the
    IDF-weighted fraction of template words found within ``slack`` words of their expected positions.
    All occurrences are returned, including overlapping ones, sorted by position and then template.
    Rows without a match, including null and empty texts, have no labels and a score of 0.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _compute_idf(docs, pa.array(vocabulary, pa.large_binary()))
    index = _InvertedIndex(templates, vocabulary, idf, slack)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], PUNCTUATION_LOWERCASE_TABLE)
        sorted_matches = sorted(
            match for match in index.matches(words) if match[-1] >= min_score
        )
        doc_indices = np.array([match[0] for match in sorted_matches], np.int64)
        matches = pa.array([match[1:] for match in sorted_matches], _MATCH_TYPE)
        return {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "n_words": words.counts,
            "matches": build_list_array(doc_indices, matches, len(batch)),
        }

    return map_text_batches(
        docs.select("doc_id", "text"), scan_batch, _RESULT_SCHEMA
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.zeroifnull(F.array_max("matches.score")),
        }
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(PUNCTUATION_LOWERCASE_TABLE).split()


def _encode_words(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its vocabulary index, or to ``len(vocabulary)`` if out of vocabulary."""
    return pc.fill_null(
        pc.index_in(words.values, vocabulary), len(vocabulary)
    ).to_numpy()


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], PUNCTUATION_LOWERCASE_TABLE)
        codes = _encode_words(words, vocabulary)
        in_vocabulary = codes < len(vocabulary)
        _, distinct_codes = distinct_per_group(
            words.owner[in_vocabulary], codes[in_vocabulary]
        )
        return dict(
            zip(("code", "documents"), np.unique(distinct_codes, return_counts=True))
        )

    counts = map_text_batches(
        docs.select("text"), count_doc_frequencies, "code INT, documents BIGINT"
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for code, total in counts.groupBy("code").agg(F.sum("documents")).collect():
        doc_frequencies[code] = total
    return np.log((docs.count() + 2) / (doc_frequencies + 1))


class _InvertedIndex:
    """Inverted index from rare key-phrase words to (template index, position) postings."""

    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        vocabulary: list[bytes],
        idf: np.ndarray,
        slack: int,
    ):
        word_to_code = {word: code for code, word in enumerate(vocabulary)}
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        self.idf, self.slack = idf, slack
        self.labels = [template.label for template in templates]
        self.codes = [
            [word_to_code[word] for word in _tokenize(template.text)]
            for template in templates
        ]
        self.phrases: list[list[range]] = []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)

        for template_idx, (template, codes) in enumerate(zip(templates, self.codes)):
            word_idf = idf[codes]
            # Anchor on the phrase with the rarest word. Its words must match at exact offsets.
            phrases = sorted(
                _find_key_phrase_ranges(template),
                key=lambda phrase: -word_idf[phrase].max(),
            )
            self.phrases.append(phrases)
            for position in sorted(phrases[0], key=lambda pos: -word_idf[pos])[
                :_NUM_INDEXED_WORDS
            ]:
                self.postings[codes[position]].append((template_idx, position))

    def matches(self, words: TokenizedTexts) -> Iterator[tuple]:
        """Yield the document index followed by the match fields for each verified match."""
        codes = _encode_words(words, self.vocabulary)
        hits = np.flatnonzero(np.isin(codes, list(self.postings)))
        doc_indices = np.searchsorted(words.offsets, hits, side="right") - 1
        doc_positions = hits - words.offsets[doc_indices]
        candidate_votes = Counter(
            (doc_idx, template_idx, doc_pos - template_pos)
            for doc_idx, doc_pos, code in zip(
                doc_indices.tolist(), doc_positions.tolist(), codes[hits].tolist()
            )
            for template_idx, template_pos in self.postings[code]
        )
        for (doc_idx, template_idx, start), votes in candidate_votes.items():
            if votes == min(_NUM_INDEXED_WORDS, len(self.phrases[template_idx][0])):
                doc_codes = codes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
                if match := self._verify(doc_codes, template_idx, start):
                    yield doc_idx, *match

    def _verify(
        self, doc_codes: np.ndarray, template_idx: int, start: int
    ) -> tuple | None:
        template_codes = self.codes[template_idx]

        def slice_codes(begin: int, end: int) -> list[int]:
            return doc_codes[max(begin, 0) : max(end, 0)].tolist()

        bounds = []
        for rank, phrase in enumerate(self.phrases[template_idx]):
            phrase_codes, expected_pos = (
                template_codes[phrase.start : phrase.stop],
                start + phrase.start,
            )
            tolerance = self.slack if rank else 0
            positions = range(expected_pos - tolerance, expected_pos + tolerance + 1)
            match_pos = next(
                (
                    pos
                    for pos in positions
                    if slice_codes(pos, pos + len(phrase_codes)) == phrase_codes
                ),
                None,
            )
            if match_pos is None:
                return None
            bounds += match_pos, match_pos + len(phrase_codes)

        is_present = [
            code in slice_codes(pos - self.slack, pos + self.slack + 1)
            for pos, code in enumerate(template_codes, start)
        ]
        score = np.average(is_present, weights=self.idf[template_codes])
        return (
            min(bounds),
            max(bounds),
            template_idx,
            self.labels[template_idx],
            float(score),
        )


def _find_key_phrase_ranges(template: LicenceTemplate) -> list[range]:
    """Return the range of word positions covered by each key phrase in braces."""
    phrases = [
        range(*(len(_tokenize(template.text[:offset])) for offset in match.span()))
        for match in re.finditer(r"\{[^{}]*\}", template.text)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"A template of {template.label} needs key phrases with words, in braces"
        )
    return phrases
