"""Fill-in-the-middle (FIM) transform: move a document's middle after its prefix and suffix.

A model trained on this text learns to generate the span between a prefix and a suffix (Bavarian et
al., "Efficient Training of Language Models to Fill in the Middle", 2022). All random choices derive
from a hash of the seed and document id, so reruns and task retries are deterministic. No shuffle is
required.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import map_text_batches
from candleflow.llm.unit_index import (
    UnitIndex,
    to_uint64_words,
    character_ends,
    token_ends,
)
from candleflow.llm.words import get_utf8_buffer

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_UNIT_END_FUNCTIONS = {"token": token_ends, "character": character_ends}
_INFILLED_SCHEMA = (
    "doc_id BIGINT, text STRING, form STRING, n_units BIGINT, "
    "prefix_chars BIGINT, middle_chars BIGINT"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting documents and inserting FIM sentinels.

    ``percent`` of documents are transformed, and ``spm_percent`` of those use the SPM format. Split
    points fall on unit boundaries: a ``"token"`` is a run of ASCII letters or any other single code
    point, and a ``"character"`` is a code point. Change ``seed`` to get different split points, for
    example for another epoch.
    """

    percent: int = 90
    spm_percent: int = 20
    unit: str = "token"
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_END_FUNCTIONS:
            raise ValueError(
                f"The unit must be one of {', '.join(_UNIT_END_FUNCTIONS)}"
            )
        is_nested = any(left in right for left, right in permutations(self.marks, 2))
        overlaps = any(
            right.startswith(left[offset:])
            for left, right in product(self.marks, repeat=2)
            for offset in range(1, len(left))
        )
        if is_nested or overlaps:
            raise ValueError(
                "Marks that contain or overlap each other could not be found again"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The sentinels that precede the prefix, suffix and middle."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id``, the training ``text``, its ``form`` and the split positions for each row.

    Two split points are sampled uniformly from the ``n_units`` + 1 boundaries, so any part may be
    empty; equal split points give an empty middle. ``prefix_chars`` and ``middle_chars`` count code
    points and are null for plain text. Null or empty text is returned plain and empty. Text that
    contains a sentinel also stays plain, since it could not be restored. Duplicate rows are split
    identically, as are equal texts with a null id. Very long texts get no special handling. Other
    columns are not read.
    """

    def transform_batch(batch: pa.RecordBatch) -> dict:
        return _infill_batch(batch, config)

    digest = F.sha2(F.concat_ws(":", F.lit(config.seed), "doc_id"), 256)
    random_ints = [
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    form = F.when(random_ints[2] % 100 >= config.percent, PLAIN)
    form = form.when(random_ints[3] % 100 < config.spm_percent, SPM).otherwise(PSM)
    docs_with_splits = docs.select(
        F.col("doc_id").cast("bigint"), "text", digest.alias("digest")
    ).select(
        "doc_id",
        "text",
        random_ints[0].alias("cut"),
        random_ints[1].alias("other_cut"),
        form.alias("form"),
    )
    return map_text_batches(docs_with_splits, transform_batch, _INFILLED_SCHEMA)


def restore_original_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert :func:`fill_in_middle`, given its output ``text`` and ``form`` columns."""

    def substring_after(sentinel: str) -> Column:
        return F.split_part(text, F.lit(sentinel), F.lit(2))

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = F.substring_index(substring_after(config.prefix_mark), prefix_end, 1)
        suffix = F.substring_index(substring_after(config.suffix_mark), suffix_end, 1)
        return F.concat(prefix, substring_after(config.middle_mark), suffix)

    return (
        F.when(form == PSM, reassemble(config.suffix_mark, config.middle_mark))
        .when(form == SPM, reassemble(config.middle_mark, config.prefix_mark))
        .otherwise(text)
    )


def _infill_batch(batch: pa.RecordBatch, config: InfillingConfig) -> dict:
    texts = batch["text"].cast(pa.string())
    data, offsets = get_utf8_buffer(texts)
    words = to_uint64_words(data)
    unit_index = UnitIndex(_UNIT_END_FUNCTIONS[config.unit](words), offsets)
    n_units = unit_index.units_before(offsets[1:])
    split_points = np.sort(
        [batch[name].to_numpy() % (n_units + 1) for name in ("cut", "other_cut")], 0
    )
    middle_start, middle_end = map(unit_index.position_after, split_points)

    form = batch["form"].to_numpy(zero_copy_only=False)
    is_plain = (form == PLAIN) | (n_units == 0)
    for sentinel in config.marks:
        if sentinel.encode() in data:
            is_plain |= pc.match_substring(texts, sentinel).to_numpy(
                zero_copy_only=False
            )

    prefix, middle, suffix = _split_prefix_middle_suffix(
        data, offsets, middle_start, middle_end
    )
    prefix_parts = (config.prefix_mark, prefix)
    suffix_parts = (config.suffix_mark, suffix)
    fim_texts = pc.if_else(
        form == SPM,
        pc.binary_join_element_wise(
            *suffix_parts, *prefix_parts, config.middle_mark, middle, ""
        ),
        pc.binary_join_element_wise(
            *prefix_parts, *suffix_parts, config.middle_mark, middle, ""
        ),
    )
    char_index = UnitIndex(character_ends(words), offsets)
    prefix_chars = char_index.units_before(middle_start)
    return {
        "doc_id": batch["doc_id"],
        "text": pc.if_else(is_plain, texts, fim_texts),
        "form": pa.array(np.where(is_plain, PLAIN, form), pa.string()),
        "n_units": n_units,
        "prefix_chars": pa.array(prefix_chars, mask=is_plain),
        "middle_chars": pa.array(
            char_index.units_before(middle_end) - prefix_chars, mask=is_plain
        ),
    }


def _split_prefix_middle_suffix(
    data: bytes, offsets: np.ndarray, middle_start: np.ndarray, middle_end: np.ndarray
) -> list[pa.Array]:
    bounds = np.append(
        np.column_stack([offsets[:-1], middle_start, middle_end]), len(data)
    )
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)
    return [parts.take(np.arange(start, len(parts), 3)) for start in range(3)]
