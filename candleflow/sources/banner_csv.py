"""Read and write legacy history files: one GBK CSV per series, with a banner above the header.

Columns vary between files, so each row stores its ``labels`` as a map from name to value, and the
non-empty values of any user-added columns in the ``other_fields`` map.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise, starmap
from operator import getitem, itemgetter, lt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.barriers import OUTCOMES, parse_label_columns
from candleflow.functions.numbers import format_double, parse_double, parse_whole
from candleflow.operators.skew import join_lookup, top_n_per_group
from candleflow.runtime import (
    checkpoint,
    require_shared_storage,
    scratch_table,
    task_count,
    split_wide_codegen,
)
from candleflow.schema import (
    BAR_KEY,
    CSV_COLUMNS,
    FILE,
    HOURLY_VALUE_COLUMNS,
    SERIES_KEY,
    TIME_COLUMN,
    value_type,
)
from candleflow.sources import files
from candleflow.sources.listing import list_files

ENCODING = "gbk"
# Chinese for "Hourly quotes".
DEFAULT_BANNER = "小时行情"

# Value columns of a parsed line, excluding its series key and timestamp.
LINE_VALUES = (*HOURLY_VALUE_COLUMNS, "labels", "other_fields")

_FIRST_DATA_LINE = 3
_ACCEPTED_CONDITION = "line_no IS NOT NULL AND reason IS NULL"
_WRITE_RESULT_SCHEMA = (
    "market string, file_name string, banner string, header string, data_rows bigint, "
    "first_time string, last_time string, size_bytes bigint"
)


def list_history_files(
    spark: SparkSession, folder: str, markets: Sequence[str] | None = None
) -> DataFrame:
    """List the files in a history folder, with each file's dashed ``symbol``."""
    return _with_symbol(list_files(spark, folder, f"*{names.CSV_SUFFIX}", markets))


def _with_symbol(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "symbol", names.strip_suffix(F.col("file_name"), names.CSV_SUFFIX)
    )


def _read_file_chunks(file: files.File, rising: bool | None = None) -> Iterator[dict]:
    """Yield one file-level record, then chunks of data lines if the file is valid.

    If ``rising`` is True, chunks are yielded only when the file's timestamps are strictly
    increasing; if False, only when they are not.
    """
    with file.open() as stream:
        try:
            deque(files.read_text_chunks(stream, ENCODING), maxlen=0)
        except UnicodeDecodeError:
            yield {"reason": "undecodable"}
            return
        stream.seek(0)
        stream.readline()
        header = (
            stream.readline().decode(ENCODING).removesuffix("\r\n").removesuffix("\n")
        )
        if TIME_COLUMN not in header.split(","):
            yield {"reason": "no_header"}
            return
        yield {"header": header}
        data_offset = stream.tell()
        time_index = header.split(",").index(TIME_COLUMN)
        if rising is None or rising == _is_strictly_increasing(
            files.read_text_chunks(stream, ENCODING), time_index
        ):
            stream.seek(data_offset)
            for chunk in files.read_text_chunks(stream, ENCODING, _FIRST_DATA_LINE):
                yield {"header": header, **chunk}


def _is_strictly_increasing(chunks: Iterable[dict], index: int) -> bool:
    """Return whether a field's string values strictly increase, which rules out duplicates."""
    rows = (
        line.split(",", index + 1)
        for chunk in chunks
        for line in chunk["text"].split("\n")
    )
    values = (fields[index] for fields in rows if len(fields) > index and fields[index])
    return all(starmap(lt, pairwise(values)))


def _make_label_serializer(header: list[str]) -> Callable[[str], str | None]:
    """Build a function that serializes a line's labels in the :func:`joined_fields` format.

    The function returns None unless every label is empty or a standard outcome value.
    """
    labels = sorted(
        {name for name in header if name.startswith("stop[") and name.endswith("]")}
    )
    if not labels:
        return lambda _: ""
    outcomes = {
        f"{value}{suffix}": value
        for value in OUTCOMES.values()
        for suffix in ("", ".0")
    }
    lookups = [
        {"": ""} | {text: f"{name}={outcomes[text]};" for text in outcomes}
        for name in labels
    ]
    # The extra index makes itemgetter return a tuple even for a single label.
    get_label_fields = itemgetter(*map(header.index, labels), 0)

    def serialize_labels(line: str) -> str | None:
        try:
            return "".join(map(getitem, lookups, get_label_fields(line.split(","))))[
                :-1
            ]
        except LookupError:
            return None

    return serialize_labels


def _read_text_chunks(
    history_files: DataFrame, rising: bool | None, joined: bool
) -> DataFrame:
    """Read files as text chunks. If ``joined``, each chunk includes a ``label_text`` per line."""

    def read_chunks(file: files.File) -> Iterator[dict]:
        for chunk in _read_file_chunks(file, rising):
            if joined and "text" in chunk:
                serialize_labels = _make_label_serializer(chunk["header"].split(","))
                chunk["label_text"] = list(
                    map(serialize_labels, chunk["text"].split("\n"))
                )
                chunk[files.MORE_BYTES] = sum(
                    map(len, filter(None, chunk["label_text"]))
                )
            yield chunk

    per_line = ["label_text"] if joined else []
    return files.map_text_files(
        history_files, read_chunks, "header", "reason", per_line=per_line
    )


def _parse_label(text: Column) -> Column:
    """Parse a label, skipping the regex for the common standard outcomes and empty values."""
    is_standard_outcome = text.isin(*map(str, OUTCOMES.values()))
    return F.when(is_standard_outcome, text.cast("int")).when(
        text != "", parse_whole(text).try_cast("int")
    )


def _parse(
    history_files: DataFrame, rising: bool | None = None, joined: bool = False
) -> DataFrame:
    """Parse files into typed rows. Column indexes are resolved once per chunk, not per line."""
    chunks_df = _read_text_chunks(history_files, rising, joined)
    header = F.col("header")
    fields = F.col("fields")
    line = F.col("line")
    bar_columns = [TIME_COLUMN, *HOURLY_VALUE_COLUMNS]

    def get_column_index(name: Column) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    def get_field(name: str) -> Column:
        return F.get(fields, F.col("places")[bar_columns.index(name)])

    label_names = F.array_distinct(
        F.filter(header, lambda name: name.startswith("stop[") & name.endswith("]"))
    )
    other_names = F.array_except(
        header, F.concat(F.lit(list(CSV_COLUMNS)), label_names)
    )
    indexed_df = chunks_df.withColumn("header", F.split(header, ",")).withColumns(
        {
            "width": F.size(header),
            "places": F.transform(F.lit(bar_columns), get_column_index),
            "label_names": label_names,
            "label_places": F.transform(label_names, get_column_index),
            "other_names": other_names,
            "other_places": F.transform(other_names, get_column_index),
        }
    )
    parsers = {"double": parse_double, "bigint": parse_whole}
    labels = F.map_from_arrays(
        "label_names",
        F.transform("label_places", lambda index: _parse_label(F.get(fields, index))),
    )
    other_fields = F.map_from_arrays(
        "other_names", F.transform("other_places", lambda index: F.get(fields, index))
    )
    other_fields = F.map_filter(other_fields, lambda _, value: value != "")
    if joined:
        labels = F.coalesce("label_text", _serialize_fields(labels))
        other_fields = F.when(F.size("other_names") == 0, "").otherwise(
            _serialize_fields(other_fields)
        )
    reason = (
        F.when(line.isNull(), F.col("reason"))
        .when(F.size(fields) != F.col("width"), "field_count")
        .when(F.col(TIME_COLUMN).isNull(), "bad_time")
    )
    indexed_df = indexed_df.withColumn("header", F.when(F.col("text").isNull(), header))
    return (
        files.explode_lines(indexed_df, per_line=["label_text"] if joined else [])
        # Without the explode, a filter on ``reason`` would re-evaluate the split for each use.
        .withColumn("fields", F.explode_outer(F.array(F.split(line, ","))))
        .withColumn(TIME_COLUMN, clock.parse_timestamp(get_field(TIME_COLUMN)))
        .withColumn("reason", reason)
        .select(
            *FILE,
            "line_no",
            "reason",
            F.when(F.col("reason").isNotNull(), line).alias("bad_line"),
            "line",
            "header",
            TIME_COLUMN,
            *(
                parsers[value_type(name)](get_field(name)).alias(name)
                for name in HOURLY_VALUE_COLUMNS
            ),
            labels.alias("labels"),
            other_fields.alias("other_fields"),
        )
        .transform(_with_symbol)
    )


def _accepted(parsed_df: DataFrame, values: Sequence[str]) -> DataFrame:
    valid_df = parsed_df.filter(_ACCEPTED_CONDITION)
    return top_n_per_group(
        valid_df, [TIME_COLUMN, *SERIES_KEY], [F.desc("line_no")], 1
    ).select(*BAR_KEY, *values)


class HistoryScan:
    """Decodes and parses history files once, then exposes their rows, headers and rejects.

    Only the columns in ``values`` are parsed. Include ``line`` to keep each line's raw text.
    """

    def __init__(self, history_files: DataFrame, values: Sequence[str] = LINE_VALUES):
        columns = (
            *FILE,
            "symbol",
            "line_no",
            "reason",
            "bad_line",
            "header",
            TIME_COLUMN,
            *values,
        )
        self._parsed = scratch_table(
            _parse(history_files).select(*columns), "history-lines"
        )
        self._values = values

    @property
    def rejects(self) -> DataFrame:
        """Rejected files (null ``line_no``) and lines, each with its ``reason``."""
        rejected_df = self._parsed.filter(F.col("reason").isNotNull())
        return rejected_df.select(
            *FILE, "line_no", "reason", F.col("bad_line").alias("line")
        )

    @property
    def headers(self) -> DataFrame:
        """The series key and ``header`` (an array of column names) of each valid file."""
        return self._parsed.filter("line_no IS NULL AND reason IS NULL").select(
            *SERIES_KEY, "header"
        )

    @property
    def rows(self) -> DataFrame:
        """Valid rows deduplicated by series and timestamp, keeping the last line."""
        return _accepted(self._parsed, self._values)


def read_history_rows(listing: DataFrame, joined: bool = False) -> DataFrame:
    """Read valid, deduplicated rows from the listed history files. Unused columns are not parsed.

    If ``joined``, ``labels`` and ``other_fields`` are serialized as in :func:`joined_fields`. These
    rows are wide, so the deduplication shuffle is limited to files that may contain duplicates:
    those whose timestamps are not strictly increasing.
    """
    if not joined:
        return _accepted(_parse(listing), LINE_VALUES)
    unique_df = _parse(listing, rising=True, joined=True).filter(_ACCEPTED_CONDITION)
    deduplicated_df = _accepted(_parse(listing, rising=False, joined=True), LINE_VALUES)
    return unique_df.select(*deduplicated_df.columns).union(deduplicated_df)


def read_history_files(
    spark: SparkSession,
    folder: str,
    markets: Sequence[str] | None = None,
    joined: bool = False,
) -> DataFrame:
    """Read valid rows from a folder of history files. See :func:`read_history_rows`."""
    return read_history_rows(list_history_files(spark, folder, markets), joined)


def joined_fields(name: str) -> Column:
    """Serialize a map's non-null entries as semicolon-separated ``name=value``, sorted by name."""
    return _serialize_fields(F.col(name)).alias(name)


def _serialize_fields(fields: Column) -> Column:
    non_null_entries = F.filter(
        F.map_entries(fields), lambda entry: entry["value"].isNotNull()
    )
    pairs = F.transform(
        F.sort_array(non_null_entries),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.array_join(pairs, ";")


def has_valid_file_name() -> Column:
    """Return a condition that is true if a series' market and symbol form a valid file path."""
    file_name = F.concat("symbol", F.lit(names.CSV_SUFFIX))
    return files.is_valid_name(F.col("market")) & files.is_valid_name(file_name)


def _format_bar_fields() -> list[Column]:
    overrides = {
        TIME_COLUMN: clock.format_timestamp(TIME_COLUMN),
        "trade_num": F.coalesce(F.col("trade_num").cast("string"), F.lit("")),
        "symbol": F.translate("symbol", ",\r\n", "???"),
    }
    return [
        overrides[name] if name in overrides else format_double(F.col(name))
        for name in CSV_COLUMNS
    ]


def _format_csv_columns(hourly_df: DataFrame) -> tuple[list[str], list[Column]]:
    """Return the CSV header names and string expressions for the bar and label columns."""
    labels = parse_label_columns(hourly_df.columns)
    label_fields = (F.expr(f"coalesce(string(`{name}`), '')") for name in labels)
    return [*CSV_COLUMNS, *(pair.header for pair in labels.values())], [
        *_format_bar_fields(),
        *label_fields,
    ]


def export_history(
    history: DataFrame, folder: str, banner: str = DEFAULT_BANNER
) -> DataFrame:
    """Write hourly bars, labels and any ``other_fields`` to files and return per-file results."""
    header, fields = _format_csv_columns(history)
    if "other_fields" not in history.columns:
        headers = (
            history.select(*SERIES_KEY).distinct().withColumn("header", F.lit(header))
        )
        lines = history.select(*BAR_KEY, F.concat_ws(",", *fields).alias("line"))
        return _write_lines(headers, lines, folder, banner)

    other_names = F.sort_array(F.flatten(F.collect_set(F.map_keys("other_fields"))))
    headers = history.groupBy(*SERIES_KEY).agg(
        F.array_union(F.lit(header), other_names).alias("header")
    )
    headers = checkpoint(headers)
    field_values = F.zip_with(
        "header",
        F.array(*fields),
        lambda name, value: F.when(value != "", value).otherwise(
            F.try_element_at("other_fields", name)
        ),
    )
    lines = join_lookup(history, headers, SERIES_KEY, spread_by=[TIME_COLUMN]).select(
        *BAR_KEY, F.array_join(field_values, ",", "").alias("line")
    )
    return _write_lines(headers, lines, folder, banner)


def rewrite_history(
    rows: DataFrame, layouts: DataFrame, folder: str, banner: str = DEFAULT_BANNER
) -> DataFrame:
    """Rewrite history files from existing lines and new bars, and return per-file results.

    ``layouts`` holds each series' existing ``header``, if any, and the ``label_names`` of its new
    bars. Missing columns are appended to the header. Rows with a ``line`` keep that text verbatim,
    so no stored value is lost or reformatted. New rows leave unknown columns empty.
    """
    column_names, fields = _format_csv_columns(rows)
    existing_header = F.coalesce("header", F.array())
    missing_columns = F.array_except(
        F.concat(F.lit(list(CSV_COLUMNS)), "label_names"), existing_header
    )
    headers = layouts.select(
        *SERIES_KEY, F.concat(existing_header, missing_columns).alias("header")
    )
    line = F.coalesce("line", F.concat_ws(",", *fields))
    lines = rows.select(*BAR_KEY, F.isnull("line").alias("is_new"), line.alias("line"))
    lines = join_lookup(
        lines, layouts.select(*SERIES_KEY), SERIES_KEY, spread_by=[TIME_COLUMN]
    )
    return _write_lines(headers, lines, folder, banner, column_names)


def _write_lines(
    headers: DataFrame,
    lines: DataFrame,
    folder: str,
    banner: str,
    new_line_columns: Sequence[str] = (),
) -> DataFrame:
    """Stream lines into one file per series.

    The format requires a single writer per series. Lines are formatted before the shuffle and
    sorted by Spark, which can spill to disk, so the writer only appends one batch at a time. If
    ``new_line_columns`` (the column order of ``is_new`` lines) is given, lines are also aligned to
    the file's header.
    """
    require_shared_storage(lines.sparkSession, folder)
    if "\n" in banner:
        raise ValueError("the banner must be a single line")

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = (
            group
            for batch in batches
            for group in batch.groupby(list(SERIES_KEY), sort=False)
        )
        results = [
            _write_file(
                folder,
                *series_key,
                banner,
                map(itemgetter(1), series_groups),
                new_line_columns,
            )
            for series_key, series_groups in groupby(groups, key=itemgetter(0))
        ]
        if results:
            yield pd.DataFrame(results)

    headers = headers.select(*SERIES_KEY, F.array_join("header", ",").alias("line"))
    with split_wide_codegen(lines.sparkSession):
        return checkpoint(
            lines.unionByName(
                headers.withColumn("is_new", F.lit(False)), allowMissingColumns=True
            )
            .repartition(task_count(lines.sparkSession), *SERIES_KEY)
            .sortWithinPartitions("symbol", "market", F.asc_nulls_first(TIME_COLUMN))
            .withColumn(TIME_COLUMN, clock.format_timestamp(TIME_COLUMN))
            .mapInPandas(write_partition, _WRITE_RESULT_SCHEMA)
        )


def _align_to_header(
    batch: pd.DataFrame, header: list[str], new_line_columns: Sequence[str]
) -> Iterator[str]:
    """Reorder the fields of new lines to match the header, and pad existing lines to its width."""
    index_by_name = {
        name: index for index, name in reversed(list(enumerate(new_line_columns)))
    }
    reorder_fields = itemgetter(*(index_by_name.get(name, -1) for name in header))
    for line, is_new in zip(batch["line"].to_list(), batch["is_new"].to_list()):
        if is_new:
            yield ",".join(reorder_fields(f"{line},".split(",")))
        else:
            yield line + "," * (len(header) - 1 - line.count(","))


def _write_file(
    folder: str,
    market: str,
    symbol: str,
    banner: str,
    batches: Iterator[pd.DataFrame],
    new_line_columns: Sequence[str] = (),
) -> dict:
    """Overwrite one file with the banner and the given lines. The first line is the header."""
    file_name = symbol + names.CSV_SUFFIX
    banner_bytes = banner.encode(ENCODING, errors="replace")
    header, timestamps, line_count = None, [], 0
    with files.replacing(files.file_uri(folder, market, file_name)) as stream:
        size_bytes = stream.write(banner_bytes + b"\n")
        for batch in batches:
            header, line_count = header or batch["line"].iloc[0], line_count + len(
                batch
            )
            lines = (
                _align_to_header(batch, header.split(","), new_line_columns)
                if new_line_columns
                else batch["line"]
            )
            text = "\n".join(lines) + "\n"
            size_bytes += stream.write(
                text.encode("ascii" if text.isascii() else ENCODING, "replace")
            )
            timestamps = timestamps[:2] + batch[TIME_COLUMN].to_list()
    return {
        "market": market,
        "file_name": file_name,
        "banner": banner_bytes.decode(ENCODING),
        "header": header,
        "data_rows": line_count - 1,
        "first_time": timestamps[1],
        "last_time": timestamps[-1],
        "size_bytes": size_bytes,
    }
