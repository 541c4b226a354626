"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleflow.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from candleflow.llm.sanitise import RedactionPolicy, find_revealing_terms, sanitise
from candleflow.llm.words import hash_words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_licences import words_of


def reference_pii_search(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = (
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.-+_ (é0",
    "b@c.d",
    "1.2.3",
    "255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 555 0100 99",
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_search(text):
    assert find_identifiers(text) == reference_pii_search(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_pii_search(text)


@pytest.mark.parametrize("run", ["a", "1", "a.", "a@", "+1", "1 "])
def test_long_repetitive_input_takes_linear_time(run):
    start_time = time.process_time()
    find_identifiers(run * 200_000 + " @")
    assert time.process_time() - start_time < 5


def generate_corpus():
    def pad_with_filler(seed, phrase):
        return f"{generate_text(seed, 30)} {phrase} {generate_text(seed + 5_000, 30)}"

    yield from ((i, pad_with_filler(i, "writes")) for i in range(300))
    yield from (
        (i, pad_with_filler(i, "Zorblé writes qz@mail.example"))
        for i in range(300, 330)
    )
    yield from (
        (i, pad_with_filler(i, "Vantrix writes quillosis")) for i in range(330, 335)
    )
    yield from (
        (i, pad_with_filler(400, "Oncely at solo@mail.example"))
        for i in range(400, 420)
    )
    yield 500, "😀 Ask Zorblé, not Oncely."
    yield 501, "é 10.0.0.1, +4111 1111 1111 116 or 4111-1111-1111-1111; 10.0.0.256"


@pytest.fixture(scope="module")
def sanitised(spark):
    return collect_by_id(
        sanitise(
            documents(spark, generate_corpus()),
            RedactionPolicy(protected=("Quillosis",)),
        )
    )


def test_masks_identifiers_and_reports_code_point_offsets(sanitised):
    assert sanitised[501].text == "é [IP], [PHONE] or [CARD]; 10.0.0.256"
    expected_spans = [
        ("ip", 2, 10),
        ("phone", 12, 31),
        ("card", 13, 31),
        ("card", 35, 54),
    ]
    assert list(map(tuple, sanitised[501].spans)) == expected_spans


def test_generalises_revealing_term_even_when_entity_is_absent(sanitised):
    assert "[NAME] writes [EMAIL]" in sanitised[300].text
    assert sanitised[500].text == "😀 Ask [NAME], not Oncely."
    assert list(map(tuple, sanitised[500].spans)) == [("generalised", 6, 12)]


def test_removes_term_that_implies_protected_phrase(sanitised):
    assert "  writes [PROTECTED] " in sanitised[330].text
    assert [span.kind for span in sanitised[330].spans] == ["removed", "protected"]


def test_duplicates_do_not_inflate_cooccurrence_and_clean_documents_are_unchanged(
    sanitised,
):
    assert [span.kind for span in sanitised[400].spans] == ["email"]
    texts = dict(generate_corpus())
    assert all(
        sanitised[i].text == texts[i] and not sanitised[i].spans for i in range(300)
    )


def make_texts_with_names(cases, fillers):
    """Generate texts that mention names with and without their email addresses.

    Each case is a (paired_count, unpaired_count) tuple for one name. ``fillers`` is the number
    of additional texts that contain no name.
    """
    snippets = [""] * fillers
    for i, (paired_count, unpaired_count) in enumerate(cases):
        snippets += [f"Name{i} p{i}@mail.example"] * paired_count + [
            f"Name{i}"
        ] * unpaired_count
    return [
        f"{generate_text(i, 30)} {snippet} {generate_text(i + 5_000, 30)}"
        for i, snippet in enumerate(snippets)
    ]


def test_name_that_usually_cooccurs_with_one_email_is_redacted_everywhere(spark):
    texts = make_texts_with_names([(10, 3)], fillers=300)
    rows_by_id = collect_by_id(sanitise(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].text == re.sub(
            "p0@[a-z.]+", "[EMAIL]", text.replace("Name0", "[NAME]")
        )


def test_disclosure_scores_match_reference_and_flag_only_revealing_names(spark):
    cases = [(paired, unpaired) for paired in (4, 10, 20) for unpaired in (0, 1, 3, 80)]
    texts = make_texts_with_names(cases, fillers=300)
    cooccurrences = Counter()
    mention_counts = Counter()
    doc_frequency = Counter(word for text in texts for word in set(words_of(text)))
    for text in texts:
        for _, start, end in reference_pii_search(text):
            before, entity_words, after = map(
                words_of, (text[:start], text[start:end], text[end:])
            )
            cooccurrences.update(
                (text[start:end], word)
                for word in {*before[-10:], *entity_words, *after[:10]}
            )
            mention_counts[text[start:end]] += 1
    expected = {}
    for (entity, word), pair_count in cooccurrences.items():
        if pair_count >= 3:
            surprisal_ratio = math.log(pair_count / doc_frequency[word]) / math.log(
                mention_counts[entity] / len(texts)
            )
            expected[word] = max(1 - surprisal_ratio, expected.get(word, -math.inf))

    terms_df = find_revealing_terms(
        documents(spark, enumerate(texts)), RedactionPolicy(generalise_from=-math.inf)
    )
    hashes = hash_words(pa.array(list(expected))).tolist()
    assert dict(terms_df.collect()) == pytest.approx(
        dict(zip(hashes, expected.values()))
    )
    redacted_terms = {
        word
        for word, score in expected.items()
        if score >= RedactionPolicy().generalise_from
    }
    revealing_names = {
        b"name%d" % i for i, (paired, unpaired) in enumerate(cases) if paired > unpaired
    }
    assert redacted_terms == revealing_names | {b"p%d" % i for i in range(len(cases))}


def test_edge_case_rows_are_not_redacted(spark):
    actual = sanitise(documents(spark, make_edge_case_rows())).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert not any(row.spans for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
