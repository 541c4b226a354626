"""Streaming audit of how document filters overlap, updated incrementally as files arrive.

The effect of any filter order can be derived from one small table: document counts per part and
*mask*, a bitmask of the filters that a document fails. All filters but one are stateless. The
exception is the duplicate filter, which removes a document if the same text has a smaller id,
possibly in a later file. The stream therefore stores each text's smallest id and the masks of the
rows with that id. When a smaller id arrives, those masks are retracted from their part's counters
and added back as duplicates.

Text metrics and hashes are computed map-side, so only digests are shuffled and stored as state.
The state grows with the corpus, so it is stored in RocksDB rather than on the executor heap.
"""

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candleflow.llm.batches import iter_text_slices
from candleflow.llm.rows import text_or_empty
from candleflow.llm.shards import serialise_columns, deserialise_columns
from candleflow.llm.words import (
    WHITESPACE_CASED_TABLE,
    TokenizedTexts,
    distinct_per_group,
)
from candleflow.runtime import (
    default_setting,
    require_shared_storage,
    get_shuffle_partitions,
)
from candleflow.sources import files
from candleflow.streaming.runner import Schedule, append_batch, read_batches

# Each filter's failure condition, as a SQL predicate over a document's counts of words, distinct
# words, code points, capital letters and symbols.
DEFAULT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
SYMBOLS = b"#$%&*|"
# Number of texts per state key. The per-key overhead is far higher than the per-text cost.
TEXTS_PER_BUCKET = 1_024
# State store defaults, used unless the session overrides them: an executor's partitions share one
# memory limit, disk space is not preallocated, and each batch checkpoints only its changes.
STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": True,
    "rocksdb.maxMemoryUsageMB": 256,
    "rocksdb.allowFAllocate": False,
    "rocksdb.changelogCheckpointing.enabled": True,
}

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_COUNT_COLUMNS = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")
_METRICS_SCHEMA = ", ".join(
    [
        "part STRING",
        *(f"{name} BIGINT" for name in ("doc_id", *_DIGEST_COLUMNS, *_COUNT_COLUMNS)),
    ]
)
_COUNTER_KEY_COLUMNS = ["part", "mask", "is_copy", "is_good", "is_toxic"]
_COUNTER_SCHEMA = (
    "part STRING, mask INT, is_copy BOOLEAN, is_good BOOLEAN, is_toxic BOOLEAN"
)
_SENTINEL_ID = 2**63 - 1


@dataclass(frozen=True)
class FilterAudit:
    """An audit whose progress, state and counters lie in ``folder``, on shared storage.

    Filters are named by one letter each; ``copy_filter`` names the one that removes exact copies.
    Documents are counted by their ``part`` column, in which null is the empty string.

    A null text is empty, and so a copy of other empty ones. Very long texts are measured whole.
    Rows that tie for a text's smallest id, such as repeated rows, all pass the copy filter, and a
    null id is larger than any other. Of several labels for one id, a 1 wins. An empty table has no
    parts and gives no rows. Other columns are not read.
    """

    spark: SparkSession
    folder: str
    filters: Mapping[str, str] = field(default_factory=DEFAULT_FILTERS.copy)
    copy_filter: str = "E"
    part: str = "lang"

    def __post_init__(self) -> None:
        require_shared_storage(self.spark, self.folder)
        names = self._names
        if len(set(names)) < len(names) or not all(
            len(n) == 1 and n.isalpha() for n in names
        ):
            raise ValueError("Each filter needs a letter of its own as its name")

    def update(self, docs: DataFrame, labels: DataFrame, expected_docs: int) -> None:
        """Update the counters with all available, unprocessed rows of the ``docs`` stream.

        ``labels`` is a table of ``doc_id``, ``quality`` and ``toxic``; a document keeps the labels
        it had on arrival. The first call sizes the state for ``expected_docs``, which affects only
        performance. After an interruption, the next call resumes without double counting.
        """

        def write_batch(changes: DataFrame, batch_id: int) -> None:
            added = F.sum(F.greatest("docs", F.lit(0))).alias("added")
            retracted = F.sum(F.greatest(-F.col("docs"), F.lit(0))).alias("retracted")
            append_batch(
                changes.groupBy(*_COUNTER_KEY_COLUMNS).agg(added, retracted),
                self._table,
                batch_id,
            )

        # Known duplicates need no state, so spread them over all buckets to avoid hot-key skew.
        bucket_key = F.when(F.col("is_copy"), F.xxhash64("doc_id")).otherwise(
            F.col(_DIGEST_COLUMNS[0])
        )
        changes = (
            self._judged(docs, labels)
            .withColumn(
                "bucket", F.pmod(bucket_key, F.lit(self._buckets(expected_docs)))
            )
            .groupBy("bucket")
            .applyInPandasWithState(
                _update_bucket_state,
                f"{_COUNTER_SCHEMA}, docs BIGINT",
                "leaders BINARY",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        with ExitStack() as stack:
            for name, value in STATE_STORE_CONFIG.items():
                conf_key = f"spark.sql.streaming.stateStore.{name}"
                stack.enter_context(default_setting(self.spark, conf_key, value))
            query = Schedule(f"{self.folder}/progress").for_each_batch(
                changes, write_batch
            )
        query.awaitTermination()

    def changes(self) -> DataFrame:
        """Return the ``added`` and ``retracted`` counts per micro-batch and counter."""
        schema = f"{_COUNTER_SCHEMA}, added BIGINT, retracted BIGINT"
        return read_batches(self.spark, self._table, schema)

    def counters(self) -> DataFrame:
        """Count ``docs`` per part, labels and ``mask``, where bit n is set if filter n fails."""
        mask = F.col("mask") + F.col("is_copy").cast("int") * (1 << len(self.filters))
        return (
            self.changes()
            .groupBy("part", mask.alias("mask"), "is_good", "is_toxic")
            .agg((F.sum("added") - F.sum("retracted")).alias("docs"))
            .filter(F.col("docs") != 0)
        )

    def report(self) -> DataFrame:
        """Return document counts per ``part``, ``filter_order`` and ``step``.

        - ``kept``: documents remaining after the step.
        - ``removed``: documents removed by the step.
        - ``good_lost``, ``toxic_lost``: removed documents labelled good or toxic.
        - ``redundant``: documents that fail this filter but were removed by an earlier step.
        - ``unique_fails``: documents that fail only this filter.
        - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders
          to get its Shapley value.
        """

        def count_docs_where(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("docs")).otherwise(0))

        mask, bit = F.col("mask"), F.col("bit")
        fails_filter = mask.bitwiseAND(bit) != 0
        removed_earlier = mask.bitwiseAND(F.col("earlier")) != 0
        removed_at_step = fails_filter & ~removed_earlier
        return (
            self.counters()
            .select("*", self._steps())
            .groupBy("part", "filter_order", "step", "bit")
            .agg(
                count_docs_where(~fails_filter & ~removed_earlier).alias("kept"),
                count_docs_where(removed_at_step).alias("removed"),
                count_docs_where(fails_filter & removed_earlier).alias("redundant"),
                count_docs_where(mask == bit).alias("unique_fails"),
                count_docs_where(removed_at_step & F.col("is_good")).alias("good_lost"),
                count_docs_where(removed_at_step & F.col("is_toxic")).alias(
                    "toxic_lost"
                ),
            )
            .withColumn(
                "shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))
            )
            .drop("bit")
        )

    @property
    def _names(self) -> list[str]:
        return [*self.filters, self.copy_filter]

    @property
    def _table(self) -> str:
        return f"{self.folder}/changes"

    def _buckets(self, expected_docs: int) -> int:
        """Return the bucket count, which is persisted as it must not change once state exists."""
        marker_path = f"{self.folder}/buckets.txt"
        if files.read_marker(marker_path) is None:
            n_buckets = max(
                expected_docs // TEXTS_PER_BUCKET,
                4 * get_shuffle_partitions(self.spark),
            )
            files.write_bytes(marker_path, str(n_buckets).encode())
        return int(files.read_marker(marker_path))

    def _judged(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each document's id, digest and counter key, before stateful deduplication."""
        metrics = docs.select(
            F.coalesce(F.col(self.part).cast("string"), F.lit("")).alias("part"),
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_SENTINEL_ID)).alias(
                "doc_id"
            ),
            text_or_empty().cast("binary").alias("text"),
        ).mapInArrow(_compute_batch_metrics, f"{_METRICS_SCHEMA}, is_copy BOOLEAN")
        flags = {"is_good": F.col("quality") == 1, "is_toxic": F.col("toxic") == 1}
        doc_labels = labels.groupBy("doc_id").agg(
            *(F.max(c).alias(n) for n, c in flags.items())
        )
        bits = (
            F.when(F.expr(condition), 1 << i).otherwise(0)
            for i, condition in enumerate(self.filters.values())
        )
        return (
            metrics.withColumn("mask", sum(bits, F.lit(0)))
            .join(doc_labels, "doc_id", "left")
            .fillna(dict.fromkeys(flags, False))
            .select("doc_id", *_DIGEST_COLUMNS, *_COUNTER_KEY_COLUMNS)
        )

    def _steps(self) -> Column:
        """Generate a row per filter order and step, with its ``bit`` and the ``earlier`` bits."""
        bits = {name: 1 << i for i, name in enumerate(self._names)}
        steps = (
            f"('{''.join(order)}', {i + 1}, {bits[name]}, {sum(map(bits.get, order[:i]))})"
            for order in permutations(bits)
            for i, name in enumerate(order)
        )
        generator = F.expr(f"inline(array({', '.join(steps)}))")
        return generator.alias("filter_order", "step", "bit", "earlier")


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace texts with digests and counts, and flag duplicates within each batch."""
    for batch in batches:
        metrics = [
            pd.DataFrame(_compute_text_metrics(batch["text"][chunk]))
            for chunk in iter_text_slices(batch["text"])
        ]
        rows = (
            batch.drop_columns("text")
            .to_pandas()
            .join(pd.concat(metrics, ignore_index=True))
        )
        yield pa.RecordBatch.from_pandas(
            rows.assign(is_copy=_is_duplicate(rows)), nthreads=1
        )


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_CASED_TABLE)
    offsets = words.text_offsets
    data = memoryview(words.data)

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        matches = words.data.translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(matches, bool)), offsets)
        )

    digests = (
        hashlib.sha256(data[start:end]).digest()
        for start, end in zip(offsets, offsets[1:])
    )
    digest_parts = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4).T
    text_indices, _ = distinct_per_group(
        words.owner, words.values.dictionary_encode().indices.to_numpy()
    )
    return {
        **dict(zip(_DIGEST_COLUMNS, digest_parts)),
        "n_words": words.counts,
        "n_distinct": np.bincount(text_indices, minlength=len(texts)),
        "n_chars": np.diff(offsets) - count_bytes(range(0x80, 0xC0)),
        "n_capitals": count_bytes(range(ord("A"), ord("Z") + 1)),
        "n_symbols": count_bytes(SYMBOLS),
    }


def _is_duplicate(rows: pd.DataFrame) -> pd.Series:
    return rows["doc_id"] > rows.groupby(_DIGEST_COLUMNS, sort=False)[
        "doc_id"
    ].transform("min")


def _update_bucket_state(
    _key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the canonical rows (those with each text's smallest id) and emit counter deltas."""
    canonical = (
        deserialise_columns(state.get[0]).to_pandas(use_threads=False)
        if state.exists
        else None
    )
    for batch in arrivals:
        rows = pd.concat([canonical, batch.drop(columns="bucket").assign(docs=1)])
        rows = rows.reset_index(drop=True)
        is_new = rows.index >= len(rows) - len(batch)
        is_duplicate = rows["is_copy"] | _is_duplicate(rows)
        superseded = rows[is_duplicate & ~is_new]
        added = rows.assign(is_copy=is_duplicate)[is_new | is_duplicate]
        yield pd.concat([superseded.assign(docs=-superseded["docs"]), added])[
            [*_COUNTER_KEY_COLUMNS, "docs"]
        ]

        canonical = rows[~is_duplicate]
        if canonical.duplicated(_DIGEST_COLUMNS[0]).any():
            canonical = canonical.groupby(
                ["doc_id", *_DIGEST_COLUMNS, *_COUNTER_KEY_COLUMNS], as_index=False
            ).sum()
    if len(canonical):
        state.update((serialise_columns(dict(canonical)),))
