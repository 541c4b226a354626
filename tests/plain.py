"""Single-process reference readers for the packed files, used to validate the Spark readers."""

import io
import math
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from candleflow.schema import (
    CSV_COLUMNS,
    HOURLY_VALUE_COLUMNS,
    RAW_SCHEMA,
    RAW_RENAMES,
    TIME_COLUMN,
)
from tests.builders import HEADER, to_epoch_millis

_INTEGER_FIELDS = ("open_time", "close_time", "count")
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def dashed(symbol):
    return re.sub("USDT$", "-USDT", symbol)


def _read_members(content):
    """Return each ZIP member's numbered non-empty lines, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            texts = {name: archive.read(name).decode() for name in archive.namelist()}
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None
    return {
        name: [
            (line_no, line)
            for line_no, line in enumerate(re.split("\r?\n", text), 1)
            if line
        ]
        for name, text in texts.items()
    }


def _is_number(name, text):
    if name in _INTEGER_FIELDS:
        return re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
    return _NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))


class ParsedArchive:
    """An archive's raw ``lines`` and either its parsed ``rows`` or an error code in ``fault``."""

    def __init__(self, market, file_name, content):
        self.file = {"market": market, "file_name": file_name}
        self.symbol = file_name.partition("-")[0]
        self.series = market, dashed(self.symbol)
        members = _read_members(content)
        self.lines = [
            self.file | {"member": member, "line_no": line_no, "line": line}
            for member, lines in (members or {}).items()
            for line_no, line in lines
        ]
        self.rows = []
        self.fault = "unreadable" if members is None else self._parse(members)

    def _parse(self, members):
        if not members or not all(members.values()):
            return "empty"
        data_lines = []
        for line in self.lines:
            if line["line_no"] > 1 or not re.search(
                "open|high|low|close", line["line"]
            ):
                data_lines.append(line)
            elif line["line"] != HEADER:
                return "bad_header"
        if any(line["line"].count(",") != 11 for line in data_lines):
            return "field_count"
        rows = []
        for line in data_lines:
            row = line | {"symbol": self.symbol}
            for name, text in zip(RAW_SCHEMA.names[:-1], line["line"].split(",")):
                if text and not _is_number(name, text):
                    return "bad_number"
                row[name] = (
                    (int if name in _INTEGER_FIELDS else float)(text) if text else None
                )
            rows.append(row)
        start_ms = to_epoch_millis(datetime(2017, 1, 1))
        end_ms = to_epoch_millis(datetime(2030, 1, 1))
        if any(
            row["open_time"] is not None and not start_ms <= row["open_time"] < end_ms
            for row in rows
        ):
            return "bad_time"
        self.rows = rows
        return None

    def bars(self):
        for row in self.rows:
            epoch_ms = row["open_time"]
            timestamp = (
                None
                if epoch_ms is None
                else datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)
            )
            renamed_row = {
                RAW_RENAMES.get(name, name): value for name, value in row.items()
            }
            yield renamed_row | {"symbol": self.series[1], TIME_COLUMN: timestamp}


def archives(data_dir):
    archive_table = pq.read_table(f"{data_dir}/archive_files.parquet").drop_columns(
        "landed_at"
    )
    return [
        ParsedArchive(**row)
        for row in archive_table.to_pylist()
        if row["file_name"].endswith(".zip")
    ]


def deduplicate_minute_rows(parsed_archives):
    """Return the highest-precedence row per series and minute, skipping series with an invalid archive."""
    invalid_series = {archive.series for archive in parsed_archives if archive.fault}

    def precedence_key(row):
        is_daily = bool(re.search(r"-\d{4}-\d\d-\d\d\.zip$", row["file_name"]))
        return is_daily, row["file_name"], row["member"], row["line_no"]

    rows = [
        row
        for archive in parsed_archives
        if archive.series not in invalid_series
        for row in archive.rows
    ]
    rows_by_key = {
        (row["market"], row["symbol"], row["open_time"]): row
        for row in sorted(rows, key=precedence_key)
    }
    return list(rows_by_key.values())


def _parse_integer(text):
    return (
        int(Decimal(text))
        if _NUMBER_PATTERN.fullmatch(text) and Decimal(text) % 1 == 0
        else None
    )


def _parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def label_text(labels):
    return ";".join(
        f"{name}={value}" for name, value in sorted(labels.items()) if value is not None
    )


def parse_history_rows(history_files):
    """Return the valid rows of legacy history files, each given as market, file_name and content."""
    rows_by_key = {}
    for file in history_files:
        try:
            _, header, *lines = re.split("\r?\n", file["content"].decode("gbk"))
        except ValueError:
            continue
        for line in lines if file["file_name"].endswith(".csv") else ():
            fields = dict(zip(header.split(","), line.split(",")))
            timestamp = _parse_timestamp(fields.get(TIME_COLUMN, ""))
            if line.count(",") != header.count(",") or timestamp is None:
                continue
            row = {
                "market": file["market"],
                "symbol": file["file_name"][:-4],
                TIME_COLUMN: timestamp,
            }
            rows_by_key[tuple(row.values())] = row
            for name in HOURLY_VALUE_COLUMNS:
                text = fields.get(name, "")
                is_number = _NUMBER_PATTERN.fullmatch(text) or text in ("inf", "-inf")
                row[name] = float(text) if is_number else None
            row["trade_num"] = _parse_integer(fields.get("trade_num", ""))
            labels = {
                name: _parse_integer(text)
                for name, text in fields.items()
                if name.startswith("stop[")
            }
            row["labels"] = label_text(labels)
            extra_columns = fields.keys() - {*CSV_COLUMNS, *labels}
            row["other_fields"] = label_text(
                {name: fields[name] or None for name in extra_columns}
            )
    return list(rows_by_key.values())
