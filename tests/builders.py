"""Builders for small synthetic candles, archives and tables used in tests."""

import hashlib
import io
import json
import zipfile
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candleflow.schema import AVG_PRICE_COLUMNS, PRICE_COLUMNS, RAW_SCHEMA, TIME_COLUMN
from candleflow.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)
BASE_URL = "https://example.invalid/spot"
HEADER = ",".join(RAW_SCHEMA.names)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours=0, minutes=0):
    return START + timedelta(hours=hours, minutes=minutes)


def to_epoch_millis(time):
    return int(time.replace(tzinfo=timezone.utc).timestamp()) * 1000


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts. ``name`` is an input table name or a DDL schema string."""
    fields = (
        field.replace("`", "").split() for field in SCHEMAS.get(name, name).split(",")
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (column, _ARROW_TYPES[type_name.lower()]) for column, type_name in fields
        ),
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def minute_row(time, price=10.0, symbol="AAAUSDT", **values):
    return {
        "market": "spot",
        "symbol": symbol,
        "file_name": f"{symbol}-1m-{time:%Y-%m-%d}.csv",
        "line_no": time.hour * 60 + time.minute + 1,
        "landed_at": time,
        "open_time": to_epoch_millis(time),
        "close_time": to_epoch_millis(time) + 59_999,
        **dict.fromkeys(PRICE_COLUMNS, price),
        "volume": 2.0,
        "quote_volume": 2 * price,
        "count": 1,
        "taker_buy_volume": 1.0,
        "taker_buy_quote_volume": price,
        "ignore": "0",
        **values,
    }


def make_hourly_row(time, price=100.0, symbol="AAA-USDT", **values):
    return {
        "market": "spot",
        "symbol": symbol,
        TIME_COLUMN: time,
        **dict.fromkeys((*PRICE_COLUMNS, *AVG_PRICE_COLUMNS), price),
        "volume": 2.0,
        "quote_volume": 2 * price,
        "trade_num": 1,
        "taker_buy_base_asset_volume": 1.0,
        "taker_buy_quote_asset_volume": price,
        "stop_3_3": 0,
        "stop_6_3": 1,
        "stop_3_6": -1,
        **values,
    }


def make_catalog_body(symbols):
    return json.dumps(
        {"symbols": [{"symbol": symbol, "status": "TRADING"} for symbol in symbols]}
    )


def catalog(spark, symbols):
    response = {
        "response_id": 1,
        "market": "spot",
        "fetched_at": START,
        "body": make_catalog_body(symbols),
    }
    return table(spark, "catalog_responses", [response])


def settings(spark, as_of=date(2024, 1, 6), published=True):
    row = {
        "market": "spot",
        "base_url": BASE_URL,
        "as_of": as_of,
        "last_month_published": published,
    }
    return table(spark, "market_settings", [row])


def csv_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in RAW_SCHEMA.names
    )


def make_zip(*members):
    """Return the bytes of a ZIP archive built from (name, text or bytes) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_archive(rows):
    return make_zip(("bars.csv", "\n".join(map(csv_line, rows))))


def make_sidecar(name, content):
    return f"{hashlib.sha256(content).hexdigest()}  {name}\n"


def write_archive(folder, name, content, market="spot", sidecar=None):
    """Write a checksum sidecar, then its archive. The sidecar defaults to the correct checksum."""
    market_dir = Path(folder) / market
    market_dir.mkdir(parents=True, exist_ok=True)
    (market_dir / f"{name}.CHECKSUM").write_text(sidecar or make_sidecar(name, content))
    (market_dir / name).write_bytes(content)


@contextmanager
def written_to(store):
    """Yield a list that is filled on exit with the rows written to ``store`` inside the block.

    Also assert that no existing data file was modified or deleted.
    """
    before = snapshot(f"{store.folder}/writes")
    written_rows = []
    yield written_rows
    after = snapshot(f"{store.folder}/writes")
    assert before.items() <= after.items()
    for path in sorted(after.keys() - before.keys()):
        if path.match("rows/*.parquet"):
            written_rows += pq.read_table(path).to_pylist()


def corrupt_partitions(store, condition):
    """Overwrite the files of matching partitions with invalid bytes so that reading them fails."""
    partitions = store.parts().filter(condition).collect()
    assert partitions
    for partition in partitions:
        Path(
            store.folder, "writes", partition.write_id, "rows", partition.file
        ).write_bytes(b"not parquet")


def snapshot(folder):
    """Return the modification time of every file under ``folder``, for detecting changes."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes
    return mtimes
