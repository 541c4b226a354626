"""Byte-level BPE encoding and decoding of documents. Neither needs a shuffle."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.batches import map_text_batches, counts_to_offsets
from candleflow.llm.transducer import Transducer

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits that the regex package recognises but tiktoken treats as unassigned code
# points. They are split as unassigned here too, so that the token ids match tiktoken's.
_RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

_IDS_PER_CHUNK = 4_096
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read base64 tokens and their ranks, by default from ``$TOKENIZER_DIR``'s ``RANKS_FILE``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class IncrementalUtf8Decoder:
    """Decodes a chunked UTF-8 stream in which a character may span chunk boundaries.

    The state is the bytes of the incomplete character and the number of bytes still missing. Every
    lead byte resets it, so only the last three bytes of a chunk need to be scanned. Invalid bytes
    become U+FFFD, exactly as if all chunks were decoded at once.
    """

    def __init__(self) -> None:
        self._open = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk``, buffering any incomplete trailing character for the next call."""
        data = self._open + chunk
        n_pending = n_missing = 0
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                n_pending = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and n_missing > 1:
                n_pending = n_pending + 1
                n_missing = n_missing - 1
            else:
                n_pending = n_missing = 0
        n_complete = len(data) - n_pending
        self._open = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, decoding an incomplete character as U+FFFD."""
        pending, self._open = self._open, b""
        return pending.decode(errors="replace")


class _PickleByValueWrapper:
    """Pickles a broadcast value together with its class, as executors may lack this package."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


class Tokenizer:
    """A BPE tokenizer whose vocabulary is compiled once and broadcast.

    Each worker caches the transducer states that it builds.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        # The extra entry after the last token is the fallback for unknown ids.
        tokens = [_REPLACEMENT_CHAR_BYTES] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens, pa.binary()))
        self._transducer = spark.sparkContext.broadcast(
            _PickleByValueWrapper(Transducer(ranks))
        )
        self._pattern = regex.compile(pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

        Null and empty texts have no tokens, and special tokens are encoded as ordinary text.
        Bytes that are not valid UTF-8 are encoded as U+FFFD.
        """

        def encode_batch(batch: pa.RecordBatch) -> dict:
            ids = self._encode_texts(batch["text"])
            return {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": ids,
            }

        schema = "doc_id BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
        return map_text_batches(docs.select("doc_id", "text"), encode_batch, schema)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids to text.

        A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 sequences
        become U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            texts = (
                "".join(self.decode_stream(_iter_id_chunks(row.values)))
                for row in id_lists
            )
            return pa.array(texts, pa.string(), size=len(id_lists))

        return F.arrow_udf(decode_batch, "string")(token_ids)

    def decode_stream(self, chunks: Iterable[pa.Array | list[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any buffered bytes."""
        tokens = self._tokens.value
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(tokens) - 1
        for chunk in chunks:
            ids = pc.fill_null(pa.array(chunk, pa.int64()), unknown_id).to_numpy()
            _, offsets, data = tokens.take(
                ids.view("uint64").clip(max=unknown_id)
            ).buffers()
            yield decoder.feed(
                data[: memoryview(offsets).cast("i")[len(ids)]].to_pybytes()
            )
        yield decoder.close()

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize and encode the texts, running the transducer once per distinct piece."""
        pieces, piece_offsets = [], [0]
        has_recent_unicode = pc.match_substring_regex(texts, _RECENT_UNICODE_PATTERN)
        for text, needs_mask in zip(texts.to_pylist(), has_recent_unicode.to_pylist()):
            pieces += (
                self._masked_pieces(text) if needs_mask else self._pattern.findall(text)
            )
            piece_offsets.append(len(pieces))
        piece_dict = pa.array(pieces, pa.binary()).dictionary_encode()

        encode = self._transducer.value.encode
        ids = []
        id_offsets = [0]
        for piece in piece_dict.dictionary.to_numpy(zero_copy_only=False):
            ids += encode(piece)
            id_offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(id_offsets, pa.array(ids, pa.int32())).take(
            piece_dict.indices
        )

        text_offsets = counts_to_offsets(encoded.value_lengths().to_numpy())[
            piece_offsets
        ]
        return pa.ListArray.from_arrays(text_offsets.astype("int32"), encoded.flatten())

    def _masked_pieces(self, text: str) -> list[str]:
        """Pre-tokenize a text, treating recently added Unicode letters and digits as symbols."""
        masked = regex.sub(
            _RECENT_UNICODE_PATTERN, _REPLACEMENT_CHAR_BYTES.decode(), text
        )
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]


def _iter_id_chunks(ids: pa.Array | None) -> Iterator[pa.Array]:
    for start in range(0, 0 if ids is None else len(ids), _IDS_PER_CHUNK):
        yield ids.slice(start, _IDS_PER_CHUNK)
