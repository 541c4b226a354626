"""Staging area for completed hourly batches, stored as CSV with headers until they are merged."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow.functions import clock
from candleflow.functions.barriers import parse_label_columns
from candleflow.runtime import task_count, split_wide_codegen
from candleflow.schema import (
    CSV_COLUMNS,
    HOURLY_VALUE_COLUMNS,
    SERIES_KEY,
    TIME_COLUMN,
    value_type,
)
from candleflow.sources import files
from candleflow.sources.tables import HOURLY_SCHEMA, empty_table, filter_markets

# Split each batch into one file per time bucket, so long batches are processed in parallel.
DAYS_PER_FILE = 256

_PARTITION_COLUMNS = ("market", "batch", "series")
# Match Spark's encoding of partition values in directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_KEY = ("market", "batch", "symbol")
_KEY_EXPRS = (
    "market",
    "coalesce(symbol, '') AS symbol",
    "timestamp_micros(bigint(batch)) AS staged_at",
)
_INDEX_SCHEMA = pa.schema(dict.fromkeys((*_BATCH_KEY, "file"), pa.string()))
_COMMIT_MARKER = "_labels.json"
_SERIES_INDEX_PATH = "_index/series"
_FILE_INDEX_PATH = "_index/files"


@dataclass(frozen=True)
class StagingArea:
    """Time-sorted batches stored under ``<folder>/<write>/market=.../batch=.../series=.../``.

    Each write creates a new subdirectory with a file index, then adds a commit marker listing its
    label columns. Output without the marker is incomplete and is ignored. Committed output is
    immutable.

    Tasks write directly to the final paths, and reads locate files through the index. With one
    directory per series, Spark's output commit and file listing would dominate the runtime.
    """

    spark: SparkSession
    folder: str

    def write(self, batches: DataFrame) -> None:
        """Stage hourly rows, which must have ``staged_at`` and may have label columns."""
        target = f"{self.folder}/{uuid.uuid4().hex}"
        label_headers = {
            name: pair.header
            for name, pair in parse_label_columns(batches.columns).items()
        }
        columns = (*CSV_COLUMNS, *label_headers)
        string_cols = {
            name: F.expr(f"coalesce(string(`{name}`), '')") for name in columns
        }
        string_cols[TIME_COLUMN] = F.coalesce(
            clock.format_timestamp(TIME_COLUMN), F.lit("")
        )
        # The original symbol is preserved in the partition path and the file index.
        string_cols["symbol"] = F.translate(string_cols["symbol"], ',"\r\n', "????")
        lines_df = batches.select(
            *SERIES_KEY,
            TIME_COLUMN,
            F.unix_micros("staged_at").cast("string").alias("batch"),
            F.zeroifnull(
                clock.timestamp_to_slot(
                    TIME_COLUMN, DAYS_PER_FILE * clock.SECONDS_PER_DAY
                )
            ).alias("stretch"),
            F.concat_ws(",", *string_cols.values()).alias("line"),
        )
        write_partition = partial(
            _write_files, target, ",".join([*CSV_COLUMNS, *label_headers.values()])
        )
        index_df = (
            lines_df.repartition(task_count(self.spark), *_BATCH_KEY, "stretch")
            .sortWithinPartitions(*reversed(_BATCH_KEY), "stretch", TIME_COLUMN)
            .select("line", *_BATCH_KEY, "stretch")
            .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        )
        with split_wide_codegen(self.spark):
            index_df.write.parquet(f"{target}/{_FILE_INDEX_PATH}")
        files.write_bytes(
            f"{target}/{_COMMIT_MARKER}",
            json.dumps(list(label_headers.values())).encode(),
        )

    def read(
        self, markets: Sequence[str] | None = None, values: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all committed batches, renaming label headers to their table column names.

        Spark cannot apply column pruning to these files. Pass ``values`` to parse only those hourly
        value columns and skip all other value and label columns.
        """
        dfs = []
        value_columns = HOURLY_VALUE_COLUMNS if values is None else values
        for target, label_headers in self._finished_writes().items():
            label_pairs = parse_label_columns(label_headers) if values is None else {}
            if _has_file_index(target):
                df = self._indexed_rows(
                    target,
                    label_headers,
                    markets,
                    [TIME_COLUMN, *value_columns, *label_pairs],
                )
            else:
                df = self._listed_rows(target, label_headers)
            label_exprs = (
                f"`{name}` AS {pair.column}" for name, pair in label_pairs.items()
            )
            time_expr = f"timestamp({TIME_COLUMN} || 'Z') AS {TIME_COLUMN}"
            dfs.append(
                df.selectExpr(*_KEY_EXPRS, time_expr, *value_columns, *label_exprs)
            )
        batches_df = self._union(dfs, f"{HOURLY_SCHEMA}, staged_at TIMESTAMP")
        return filter_markets(batches_df, markets).drop(
            *set(HOURLY_VALUE_COLUMNS).difference(value_columns)
        )

    def layouts(self, markets: Sequence[str] | None = None) -> DataFrame:
        """Return each committed series with its ``label_names``, without listing data directories."""
        dfs = []
        for target, label_headers in self._finished_writes().items():
            reader = self.spark.read.schema("market STRING, symbol STRING")
            index_path = (
                _FILE_INDEX_PATH if _has_file_index(target) else _SERIES_INDEX_PATH
            )
            label_names = F.from_json(F.lit(json.dumps(label_headers)), "ARRAY<STRING>")
            dfs.append(
                reader.parquet(f"{target}/{index_path}").withColumn(
                    "names", label_names
                )
            )
        batches_df = self._union(
            dfs, "market STRING, symbol STRING, names ARRAY<STRING>"
        )
        merged_names = F.array_distinct(F.flatten(F.sort_array(F.collect_set("names"))))
        return (
            filter_markets(batches_df, markets)
            .groupBy(*SERIES_KEY)
            .agg(merged_names.alias("label_names"))
        )

    def finished_series(self, markets: Sequence[str] | None = None) -> DataFrame:
        """Return the keys of all series with at least one committed batch."""
        return self.layouts(markets).select(*SERIES_KEY)

    def _indexed_rows(
        self,
        target: str,
        label_headers: list[str],
        markets: Sequence[str] | None,
        wanted: list[str],
    ) -> DataFrame:
        index_df = self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{target}/{_FILE_INDEX_PATH}"
        )
        fields = _fields(label_headers)
        column_types = {name: fields[name] for name in wanted}
        schema = pa.schema(column_types | dict.fromkeys(_BATCH_KEY, pa.string()))
        return (
            filter_markets(index_df, markets)
            .repartition(task_count(self.spark), "file")
            .mapInArrow(
                partial(_read_files, target, fields, wanted), from_arrow_schema(schema)
            )
        )

    def _listed_rows(self, target: str, label_headers: list[str]) -> DataFrame:
        """Read a legacy write, which has no file index, using partition discovery."""
        schema = pa.schema(
            _fields(label_headers) | dict.fromkeys(_PARTITION_COLUMNS, pa.string())
        )
        reader = self.spark.read.options(mode="FAILFAST", header=True)
        with files.batched_discovery(self.spark):
            df = reader.csv(target, from_arrow_schema(schema))
        return df.withColumn("symbol", F.col("series"))

    def _finished_writes(self) -> dict[str, list[str]]:
        targets = (
            f"{self.folder}/{name}" for name in files.list_subfolders(self.folder)
        )
        markers = {
            target: files.read_marker(f"{target}/{_COMMIT_MARKER}")
            for target in targets
        }
        return {target: json.loads(text) for target, text in markers.items() if text}

    def _union(self, dfs: list[DataFrame], fallback_schema: str) -> DataFrame:
        dfs = dfs or [empty_table(self.spark, fallback_schema)]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )


def _has_file_index(target: str) -> bool:
    return bool(files.entries(f"{target}/{_FILE_INDEX_PATH}"))


def _fields(label_headers: list[str]) -> dict[str, pa.DataType]:
    """Return the column names and Arrow types of a staged file, in file order."""
    arrow_types = {"double": pa.float64(), "bigint": pa.int64()}
    value_types = {name: arrow_types[value_type(name)] for name in HOURLY_VALUE_COLUMNS}
    return (
        dict.fromkeys(CSV_COLUMNS, pa.string())
        | value_types
        | dict.fromkeys(label_headers, pa.int32())
    )


def _format_partition_folder(name: str, value: str | None) -> str:
    if value is None:
        return f"{name}={_NULL_PARTITION}"
    return f"{name}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"


def _write_files(
    target: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines to CSV files and return their index entries. Task retries are idempotent."""

    def write_file(key: tuple, runs: Iterator[tuple]) -> dict:
        *batch_key, time_bucket = key
        path = "/".join(
            [
                *map(_format_partition_folder, _PARTITION_COLUMNS, batch_key),
                f"part-{time_bucket:05}.csv",
            ]
        )
        with files.replacing(f"{target}/{path}") as stream:
            stream.write(f"{header}\n".encode())
            for _, text in runs:
                stream.write(text + b"\n")
        return dict(zip(_BATCH_KEY, batch_key), file=path)

    runs = (run for batch in batches for run in _group_lines_by_key(batch))
    index_entries = (write_file(*group) for group in groupby(runs, itemgetter(0)))
    return files.to_record_batches(index_entries, _INDEX_SCHEMA, "file")


def _group_lines_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bytes]]:
    """Group consecutive lines by the remaining columns and return ``(key, joined text)`` pairs."""
    lines, *key_columns = batch.columns
    codes = [
        column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for column in key_columns
    ]
    run_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    runs = pa.ListArray.from_arrays(
        np.append(run_starts, len(batch)), lines.cast(pa.binary())
    )
    run_keys = zip(*(column.take(run_starts).to_pylist() for column in key_columns))
    return zip(run_keys, pc.binary_join(runs, b"\n").to_pylist())


def _read_files(
    target: str,
    fields: dict[str, pa.DataType],
    wanted: list[str],
    index: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read the ``wanted`` columns from the indexed files, batching small files for parsing.

    Fails if a line has the wrong number of fields or a malformed value in a requested column.
    """

    def read_blocks(entry: dict) -> Iterator[dict]:
        with files.File(f"{target}/{entry['file']}").open() as stream:
            stream.readline()
            while block := stream.read(files.PIECE_BYTES) + stream.readline():
                text = block if block.endswith(b"\n") else block + b"\n"
                yield entry | {"text": text, "lines": text.count(b"\n")}

    schema = pa.schema([*_INDEX_SCHEMA, ("text", pa.binary()), ("lines", pa.int64())])
    records = (
        block
        for batch in index
        for entry in batch.to_pylist()
        for block in read_blocks(entry)
    )
    for batch in files.to_record_batches(records, schema, "text"):
        parsed = csv.read_csv(
            pa.BufferReader(b"".join(batch["text"].to_pylist())),
            csv.ReadOptions(column_names=list(fields), use_threads=False),
            csv.ParseOptions(quote_char=False, ignore_empty_lines=False),
            csv.ConvertOptions(
                column_types=fields,
                include_columns=wanted,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        block_indices = np.repeat(np.arange(len(batch)), batch["lines"].to_numpy())
        key_columns = {name: batch[name].take(block_indices) for name in _BATCH_KEY}
        yield from pa.table(
            dict(zip(wanted, parsed.columns)) | key_columns
        ).to_batches()
