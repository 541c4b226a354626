"""Test fill-in-the-middle splitting against a regex-based reference and for exact round trips."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleflow.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from candleflow.llm.unit_index import (
    UnitIndex,
    to_uint64_words,
    character_ends,
    token_ends,
)
from candleflow.llm.words import get_utf8_buffer
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}
# Covers characters adjacent to the ASCII letter ranges, and code points of every UTF-8 length
# whose bytes could be mistaken for letters.
EDGE_CASE_TEXT = st.text("azAZ@[`{ \n\x00\x7fÁáڀၡ😀", max_size=40) | st.text(
    max_size=20
)


def reference_infill(doc_id, text, config):
    text = text or ""
    units = re.findall(PATTERNS[config.unit], text)
    key = str(config.seed) if doc_id is None else f"{config.seed}:{doc_id}"
    hash_values = [
        int(part, 16)
        for part in re.findall(".{8}", hashlib.sha256(key.encode()).hexdigest())
    ]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, text, "plain", len(units), None, None
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = [config.prefix_mark + prefix, config.suffix_mark + suffix]
    form, segments = (
        ("spm", segments[::-1])
        if hash_values[3] % 100 < config.spm_percent
        else ("psm", segments)
    )
    output = "".join([*segments, config.middle_mark, middle])
    return doc_id, output, form, len(units), len(prefix), len(middle)


@pytest.mark.parametrize(
    "unit, ends", [("token", token_ends), ("character", character_ends)]
)
@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_unit_counts_and_offsets_match_regex(unit, ends, texts):
    data, offsets = get_utf8_buffer(pa.array(texts))
    index = UnitIndex(ends(to_uint64_words(data)), offsets)
    units_per_text = [re.findall(PATTERNS[unit], text) for text in texts]
    counts = index.units_before(offsets[1:])
    assert counts.tolist() == list(map(len, units_per_text))
    for num_units in range(counts.max() + 1):
        actual = index.position_after(np.minimum(num_units, counts)) - offsets[:-1]
        assert actual.tolist() == [
            len("".join(units[:num_units]).encode()) for units in units_per_text
        ]


@pytest.mark.parametrize(
    "style",
    [
        InfillingConfig(),
        InfillingConfig(100, 50, "character", 7, "«pre»", "«suf»", "«mid»"),
    ],
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, style):
    sentinel_edge_cases = [
        "<S<P><M",
        "a<M>b",
        "P> <S <M< >",
        "<<<SSS>>>",
        "«mid",
        "x«suf»",
        "a",
        "é",
    ]
    rows = [*((n, generate_text(n, n)) for n in range(200)), *make_edge_case_rows()]
    rows += enumerate(sentinel_edge_cases * 20, -1_000)
    result_df = fill_in_middle(documents(spark, rows), style)
    actual = result_df.select(
        "*", restore_original_text(F.col("text"), F.col("form"), style)
    ).collect()
    expected = [(*reference_infill(*row, style), row[1] or "") for row in rows]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("mark", ["<S>", "", "S", ">x", "aba"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="Marks"):
        InfillingConfig(prefix_mark=mark)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text(spark, rows):
    actual = fill_in_middle(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, "", "plain", 0, None, None) for doc_id, _ in rows
    ]
