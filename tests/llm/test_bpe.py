import itertools
import random
import sys
from collections import Counter

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candleflow.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    IncrementalUtf8Decoder,
    read_ranks,
)
from candleflow.llm.transducer import Transducer
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def tokenizer(spark, ranks):
    return Tokenizer(spark, ranks)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, tokenizer):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        "It's  they'LL 12,345.6\r\n\n  end \x1c\x85  <|endoftext|>   ",
        "日本語のテキスト, русский, العربية, हिन्दी, 👩‍👩‍👧 é",
        *("".join(rng.choices(tokens, k=2_000)) for _ in range(20)),
        *(
            character * length
            for character in "a .-=0é"
            for length in (2, 3, 17, 64, 257)
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = tokenizer.encode(documents(spark, rows))
    actual = encoded_df.withColumn("text", tokenizer.decode("token_ids")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    for row in actual:
        assert row.token_ids == reference_encode(row.text)
        assert row.n_tokens == len(row.token_ids)


def test_pretokenization_matches_tiktoken_for_unicode_letters_and_digits(spark):
    # With only these merges, a token spans two characters iff they are in the same pre-token.
    merges = [
        prefix + bytes([byte])
        for prefix in (b"a", b"1", b"!")
        for byte in range(0xC2, 0xF5)
    ]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(merges, len(BYTE_RANKS))
    }
    non_ascii_chars = "".join(map(chr, range(0x80, sys.maxunicode + 1)))
    characters = regex.findall(r"[\p{L}\p{N}\s]", non_ascii_chars)
    texts = [separator.join(characters) for separator in "a1!"]
    actual = collect_by_id(
        Tokenizer(spark, ranks).encode(documents(spark, enumerate(texts)))
    )
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert all(
        actual[doc_id].token_ids == reference_encode(text)
        for doc_id, text in enumerate(texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_merge_lists(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    tokens = [b"a", b"b", b"c"]
    while len(tokens) < 25:
        token = rng.choice(tokens) + rng.choice(tokens)
        if (
            len(make_tiktoken_encoding(ranks, ".+").encode_ordinary(token.decode()))
            == 2
        ):
            ranks[token] = len(ranks)
            tokens.append(token)
    transducer = Transducer(ranks, max_arcs=50)
    reference_encode = make_tiktoken_encoding(ranks, ".+").encode_ordinary
    for _ in range(200):
        piece = b"".join(rng.choices(tokens, k=rng.randrange(12)))
        assert transducer.encode(piece) == reference_encode(piece.decode())


def test_lookahead_is_bounded_for_long_input(ranks):
    transducer = Transducer(ranks)
    transducer.encode(generate_text(1, 5_000).replace(" ", "").encode() + b"a" * 5_000)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


@pytest.mark.parametrize("broken", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_rejects_invalid_bpe_vocabulary(broken):
    with pytest.raises(ValueError):
        Transducer(broken)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(list("aé日😀".encode()) + [0xC0, 0xE0, 0xED, 0xF4, 0xFF])),
    st.data(),
)
def test_incremental_decoding_matches_one_shot_decoding(values, data):
    chunk_size = data.draw(st.integers(1, 5))
    decoder = IncrementalUtf8Decoder()
    parts = [
        decoder.feed(bytes(values[start : start + chunk_size]))
        for start in range(0, len(values), chunk_size)
    ]
    assert "".join(parts) + decoder.close() == bytes(values).decode(errors="replace")


def test_decode_stream_emits_character_on_its_final_token(ranks, tokenizer):
    ids = [[ranks[bytes([byte])]] for byte in "a😀".encode()]
    parts = tokenizer.decode_stream(itertools.chain(ids, [[]], ids[1:2]))
    assert list(parts) == ["a", "", "", "", "😀", "", "", "�"]


def test_decode_handles_null_arrays_and_unknown_ids(spark, ranks, tokenizer):
    rows = [(None,), ([],), ([ranks[b"a"], None, -1, 10**6],)]
    decoded_df = spark.createDataFrame(rows, "ids ARRAY<INT>").select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "a" + 3 * "�"]


def test_empty_input(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []
