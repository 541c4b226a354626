import math
import random
import re
from collections import Counter
from itertools import count

import pytest

from candleflow.llm.licence_notices import NOTICES, SHORT_NOTICES, LicenceTemplate
from candleflow.llm.licences import scan_licences
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_phrase_positions_match_naive_search(spark):
    templates = (
        *SHORT_NOTICES,
        LicenceTemplate("echo", "{cc cc}"),
        LicenceTemplate("single", "{nc}"),
    )
    fragments = "under the|MIT|license|Apache License,|version|2.0|CC|by-nc|BY|é|mité|_|\n".split(
        "|"
    )
    rng = random.Random(0)
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    rows = [
        *enumerate([*texts, "under the", "MIT license", "cc by nc"]),
        *make_edge_case_rows(),
    ]
    actual = scan_licences(documents(spark, rows), templates).collect()
    assert len(actual) == len(rows)
    assert {label for row in actual for label in row.labels} == {
        template.label for template in templates
    }

    phrases = [words_of(template.text) for template in templates]
    for row in actual:
        words = words_of(dict(rows)[row.doc_id])
        assert row.n_words == len(words)
        assert [(match.first_word, match.template) for match in row.matches] == [
            (start, template_index)
            for start in range(len(words))
            for template_index, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]
        assert row.score == bool(row.matches)


def sliding_window_matches(words, template, idf, slack=4):
    """Yield (start, end, score) for each offset at which the template's key phrases match.

    The rarest key phrase must align exactly; the others may be off by up to ``slack`` words.
    """
    template_words = words_of(template.text)
    key_phrases = []
    for match in re.finditer("{.*?}", template.text):
        key_phrases.append(
            (len(words_of(template.text[: match.start()])), words_of(match[0]))
        )
    rarest_phrase = max(key_phrases, key=lambda phrase: max(map(idf, phrase[1])))
    for start in range(-len(template_words), len(words)):
        bounds = []
        for position, phrase in key_phrases:
            tolerance = 0 if position == rarest_phrase[0] else slack
            search_range = range(
                max(start + position - tolerance, 0), start + position + tolerance + 1
            )
            match_starts = [
                i for i in search_range if words[i : i + len(phrase)] == phrase
            ]
            bounds += (
                [match_starts[0], match_starts[0] + len(phrase)]
                if match_starts
                else [None]
            )
        if None not in bounds:
            windows = (
                words[max(i - slack, 0) : max(i + slack + 1, 0)] for i in count(start)
            )
            matched_idf = sum(
                idf(word)
                for word, window in zip(template_words, windows)
                if word in window
            )
            yield min(bounds), max(bounds), matched_idf / sum(map(idf, template_words))


def test_template_spans_and_scores_match_sliding_window_search(spark):
    def add_noise(notice):
        edits = ([], ["extra", "words"])
        fragments = (
            rng.choices([[word], *edits], (24, 1, 1))[0] for word in notice.text.split()
        )
        return " ".join(sum(fragments, []))

    def idf(word):
        return math.log((len(texts) + 2) / (doc_frequency[word] + 1))

    rng = random.Random(1)
    texts = [" ".join(map(add_noise, rng.choices(NOTICES, k=3))) for _ in range(80)]
    doc_frequency = Counter(word for text in texts for word in set(words_of(text)))
    rows_by_id = collect_by_id(scan_licences(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        expected = sorted(
            (start, end, template_index, notice.label, score)
            for template_index, notice in enumerate(NOTICES)
            for start, end, score in sliding_window_matches(words_of(text), notice, idf)
            if score >= 0.5
        )
        assert list(map(tuple, rows_by_id[doc_id].matches)) == list(
            map(pytest.approx, expected)
        )
    assert (
        sum(match.score < 1 for row in rows_by_id.values() for match in row.matches) > 5
    )


def test_each_notice_gets_only_its_own_label(spark):
    rows = [
        (i, f"{generate_text(i, 50)}\n# {notice.text}\n{generate_text(i, 5)}")
        for i, notice in enumerate(NOTICES)
    ]
    rows_by_id = collect_by_id(scan_licences(documents(spark, rows)))
    assert [rows_by_id[doc_id].labels for doc_id, _ in rows] == [
        [notice.label] for notice in NOTICES
    ]


def test_fuzzy_match_requires_key_phrases_near_expected_positions(spark):
    texts = [
        "GNU General Public License (GPL), in version 3",
        "under the GNU General Public License",
        "under the GNU General License, version 3",
        f"under the GNU General Public License {generate_text(1, 40)} version 3",
    ]
    rows_by_id = collect_by_id(scan_licences(documents(spark, enumerate(texts))))
    assert [rows_by_id[doc_id].labels for doc_id in range(4)] == [["gpl-3"], [], [], []]
    assert 0.5 < rows_by_id[0].score < 1


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(documents(spark, []), [LicenceTemplate("vague", "some licence")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
