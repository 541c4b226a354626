"""Synthetic dataset of edge cases. All malformed data in it is intentional.

Series cross day and block boundaries, have gaps longer than a block, start with null prices, and
use symbols that are problematic in paths. Minute values are multiples of 1/4, so sums are exact.
"""

import json
import math
import random
import warnings
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from candleflow.schema import AVG_PRICE_COLUMNS, CSV_COLUMNS, PRICE_COLUMNS, TIME_COLUMN
from tests.builders import (
    HEADER,
    make_archive,
    make_arrow_table,
    csv_line,
    make_hourly_row,
    minute_row,
    make_sidecar,
    make_zip,
)

END = datetime(2026, 1, 3)
# A midnight that is a boundary of both minute blocks and hour blocks.
BLOCK_BOUNDARY = datetime(1970, 1, 1) + timedelta(days=340 * 60)
EDGE_CASE_BASE_ASSETS = ["A%20B C:=+", "雾岚", "USDTX", "BTCUP", "1000X"]
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)


def write_tables(folder, seed=7):
    rng = random.Random(seed)
    archives = _make_archives(rng)
    tables = {
        "minute_rows": _make_minute_rows(rng),
        "hourly_history": _make_history_rows(rng),
        "staged_bars": _make_staged_rows(rng),
        "archive_files": archives,
        "checksum_files": _make_sidecars(archives),
        "history_files": _make_history_files(),
        "catalog_responses": _make_catalog_responses(rng, archives),
        "fetch_tries": _make_download_attempts(rng),
        "checksum_checks": _make_checksum_checks(rng),
        "market_settings": [
            {
                "market": market,
                "base_url": f"https://example.invalid/{market}",
                "as_of": END.date(),
                "last_month_published": market == "spot",
            }
            for market in ("spot", "swap")
        ],
        "live_history_files": _make_live_history_files(),
        "market_sentinels": [{"market": "spot", "symbol": "OLD-USDT"}],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def make_random_minute_row(rng, time, symbol, null_rate, **values):
    """Return a bar with random, mutually inconsistent fields, each null at ``null_rate``."""
    fields = {name: rng.randint(36, 46) / 4 for name in PRICE_COLUMNS}
    fields["volume"] = rng.choice([0.0, 0.0, 1.0, 2.0, 4.0, -1.0])
    fields["quote_volume"] = rng.choice(
        [0.0, 3.0, 600_000.25] + [fields["volume"] * 10.25] * 9
    )
    fields["count"] = rng.randint(0, 9)
    if rng.random() < 0.03:
        fields["close"] = rng.choice([0.0, -2.0])
    masked_fields = {
        name: None if rng.random() < null_rate else value
        for name, value in fields.items()
    }
    return minute_row(time, symbol=symbol, **(masked_fields | values))


def _make_minute_rows(rng):
    rows = []
    base_assets = [f"S{index}" for index in range(36)] + EDGE_CASE_BASE_ASSETS
    symbols = [f"{base}USDT" for base in base_assets] + ["007"]
    for index, symbol in enumerate(symbols):
        boundary = BLOCK_BOUNDARY if index % 3 == 0 else END - 48 * HOUR
        time = boundary - rng.choice([1, 2, 3, 4, 5, 58, 63, 200]) * MINUTE
        null_rate = rng.choice([0, 0.2, 0.6])
        num_leading_nulls = rng.choice([0, 0, 2, 9])
        for step in range(rng.choice([1, 2, 5, 12, 60])):
            null_prices = (
                dict.fromkeys(("open", "close")) if step < num_leading_nulls else {}
            )
            market = "swap" if index % 4 == 0 else "spot"
            rows.append(
                make_random_minute_row(
                    rng, time, symbol, null_rate, market=market, **null_prices
                )
            )
            time += rng.choice([1, 1, 1, 1, 2, 3, 6, 30, 31, 59, 122]) * MINUTE
    for days in (-62, -61, 3):
        burst_start = BLOCK_BOUNDARY + timedelta(days=days, minutes=-20)
        rows += [
            make_random_minute_row(rng, burst_start + step * MINUTE, "FARUSDT", 0.1)
            for step in range(40)
        ]

    for line_no, row in enumerate(rng.sample(rows, 150), start=5_000):
        monthly_file = f"{row['symbol']}-1m-2025-12.csv"
        duplicate = row | {
            "line_no": line_no,
            "file_name": rng.choice([row["file_name"], monthly_file]),
        }
        epoch = row["open_time"]
        overrides = [
            {},
            {"close": 9.0},
            {"high": math.nan},
            {"volume": math.inf},
            {"close_time": 0},
        ]
        overrides += [
            {"open_time": time}
            for time in (None, epoch + 7, epoch * 1000, epoch // 1000, 2**63 - 1)
        ]
        rows.append(duplicate | rng.choice(overrides))
    return rows + rng.sample(rows, 80)


def _walk(rng, symbol, hours_back, factor_returns, market="spot"):
    price = rng.uniform(1, 200)
    for hours_ago in hours_back:
        open_price = price
        price = price * math.exp(factor_returns[hours_ago] + rng.gauss(0, 0.008))
        spread = 1.08 if rng.random() < 0.01 else 1 + rng.random() / 100
        row = make_hourly_row(
            END - hours_ago * HOUR,
            open_price * (1 + rng.gauss(0, 0.001)),
            symbol,
            market=market,
            open=open_price,
            close=price,
            high=max(open_price, price) * spread,
            low=min(open_price, price) / spread,
            quote_volume=rng.uniform(400, 9_000),
            stop_3_3=rng.choice([-1, 0, 1, 2, None]),
        )
        if hours_ago % 500 in range(315, 326) or rng.random() < 0.02:
            row |= {"volume": 0.0, "quote_volume": 0.0, "trade_num": 0}
        if rng.random() < 0.003:
            invalid_price = rng.choice([None, math.nan, math.inf, -1.0])
            row[rng.choice((*PRICE_COLUMNS, *AVG_PRICE_COLUMNS))] = invalid_price
        yield row


def _make_history_rows(rng):
    factors = [[rng.gauss(0, 0.012) for _ in range(8_000)] for _ in range(2)]
    boundary_offset = (END - BLOCK_BOUNDARY) // HOUR
    sparse_hours = [
        *range(7_300, 7_000, -1),
        5_000,
        3_600,
        3_500,
        *range(boundary_offset + 3, boundary_offset - 9, -1),
        60,
        2,
    ]
    rows = [
        *_walk(rng, "LONG-USDT", range(2_900, 0, -1), factors[0]),
        *_walk(
            rng,
            "LONG-USDT",
            range(boundary_offset + 60, boundary_offset - 60, -1),
            factors[0],
            "swap",
        ),
        *_walk(rng, "SPARSE-USDT", sparse_hours, factors[1]),
        *(
            make_hourly_row(END - hours_ago * HOUR, 5.0, "FLAT-USDT")
            for hours_ago in range(1, 200)
        ),
        *(
            make_hourly_row(END - hours_ago * HOUR, 2.0**-hours_ago, "DOUBLING-USDT")
            for hours_ago in range(1, 130)
        ),
        make_hourly_row(END + 200 * HOUR, 1.0, "FUTURE-USDT"),
    ]
    symbols = [
        f"{base}-USDT"
        for base in [
            "S1",
            "S2",
            "S5",
            "S7",
            "GOOD",
            "WRONG",
            "LATE",
            *EDGE_CASE_BASE_ASSETS,
        ]
    ]
    for index, symbol in enumerate([*symbols, "007"]):
        hours_back = range(rng.choice([90, 170, 240]), rng.choice([0, 0, 30]), -1)
        rows += _walk(rng, symbol, hours_back, factors[index % 2])
    # Leave gaps on days whose archives are valid, unverified, malformed and missing.
    hours_around_gaps = [
        (f"{base}-USDT", hours_ago)
        for base in ("CUT", "LONELY")
        for hours_ago in (1, *range(80, 120))
    ]
    return rows + [
        make_hourly_row(END - hours_ago * HOUR, 3.0, symbol)
        for symbol, hours_ago in hours_around_gaps
    ]


def _make_staged_rows(rng):
    rows = []
    for base in [
        "LONG",
        "S1",
        "NEW",
        "OLD",
        "BARE",
        "BROKEN",
        "CUT",
        *EDGE_CASE_BASE_ASSETS[:4],
    ]:
        for batch_index in range(rng.randint(1, 4)):
            start_time = END - rng.randint(-5, 40) * HOUR
            for step in range(rng.randint(1, 12)):
                time = start_time + step * HOUR
                price = rng.uniform(1e-7, 1e9)
                avg_price = rng.choice([1.0, 1.0, None, math.nan, math.inf, -math.inf])
                staged_at = END + batch_index * MINUTE
                rows.append(
                    make_hourly_row(
                        time,
                        price,
                        f"{base}-USDT",
                        staged_at=staged_at,
                        avg_price_1m=avg_price,
                    )
                )
    return rows + [
        make_hourly_row(
            END - hours_ago * HOUR,
            5.0,
            "FLAT-USDT",
            staged_at=END,
            stop_3_3=hours_ago % 2,
        )
        for hours_ago in range(3, 9)
    ]


def _make_archives(rng):
    def make_bars(day):
        minutes = sorted(rng.sample(range(1_440), 25))
        return [
            make_random_minute_row(rng, day + minute * MINUTE, "", 0.05)
            for minute in minutes
        ]

    days = [END - timedelta(days=days_ago) for days_ago in (1, 2, 3)]
    line, second_line = map(csv_line, make_bars(days[0])[:2])
    epoch, _, *fields = line.split(",")
    rest = ",".join(fields)
    with warnings.catch_warnings(action="ignore"):
        duplicate_member_zip = make_zip(
            ("a.csv", "rubbish"), ("a.csv", line), ("b.csv", f"{epoch},7,{rest}")
        )
    edge_cases = {
        "GOOD": make_zip(("a.csv", f"{HEADER}\r\n{line}\r\n\r\n{second_line}\r\n")),
        "TWICE": duplicate_member_zip,
        "NUMBERS": make_zip(
            (
                "a.csv",
                f"\n{epoch},+1.e1,{rest}\n{int(epoch) + 5},.5E-3,{rest}\n,,{rest}",
            )
        ),
        "HEADONLY": make_zip(("a.csv", HEADER)),
        "ZERO": b"",
        "CUT": make_archive(make_bars(days[0]))[:-30],
        "LATIN": make_zip(("a.csv", line), ("b.csv", b"\xff\xfe")),
        "NOMEMBER": make_zip(),
        "BLANK": make_zip(("a.csv", "short,line"), ("b.csv", "\r\n\n")),
        "REORDERED": make_zip(
            ("a.csv", ",".join(sorted(HEADER.split(","))) + "\nshort,line")
        ),
        "SHORT": make_zip(("a.csv", f"{epoch},{rest}\n{epoch},text,{rest}")),
        "LATEHEADER": make_zip(("a.csv", f"\n{HEADER}\n{line}")),
        "MICROS": make_zip(("a.csv", f"{epoch}000,1,{rest}")),
        "HUGE": make_zip(("a.csv", f"{epoch}0000000,1,{rest}")),
        "FRACTION": make_zip(("a.csv", f"{epoch}.0,1,{rest}")),
        **{
            f"BAD{index}": make_zip(("a.csv", f"{epoch},{text},{rest}"))
            for index, text in enumerate(["1e999", "NaN", "1d", " 1", "0x1p3"])
        },
    }
    contents = {
        f"{base}USDT-1m-2026-01-02.zip": content for base, content in edge_cases.items()
    }
    for base in [
        "GOOD",
        "CUT",
        "WRONG",
        "LONELY",
        "LOUD",
        "S2",
        *EDGE_CASE_BASE_ASSETS,
    ]:
        for day in days[1:]:
            contents[f"{base}USDT-1m-{day:%Y-%m-%d}.zip"] = make_archive(make_bars(day))
    for name in (
        "GOODUSDT-1m-2025-12.zip",
        "GOODUSDT-1m-2025-12-30.zip",
        "GOODUSDT-1m-2021-02.zip",
        "GOODUSDT-1m-2025-02-30.zip",
        "GOODUSDT-1m-2026-01-03.zip.tmp",
        "GOODUSDT-1m-2025-11.ZIP",
        "nodash.zip",
        "-1m-2025-12.zip",
    ):
        contents[name] = make_archive(make_bars(days[2]))
    contents["LATEUSDT-1m-2026-01-02.zip"] = make_archive(
        make_bars(END - timedelta(days=20))
    )
    rows = [
        {"market": "spot", "file_name": name, "content": data}
        for name, data in contents.items()
    ]
    rows.append(
        rows[0] | {"market": "swap", "content": make_archive(make_bars(days[0]))}
    )
    return [row | {"landed_at": END - rng.randint(0, 99) * MINUTE} for row in rows]


def _make_sidecars(archives):
    rows = [{"market": "spot", "file_name": "ORPHAN.zip.CHECKSUM", "body": "0" * 64}]
    for archive in archives:
        name = archive["file_name"]
        valid_body = make_sidecar(name, archive["content"])
        body_overrides = {
            "WRONGUSDT-1m-2026-01-01.zip": "0" * 64,
            "LOUDUSDT-1m-2026-01-01.zip": valid_body.upper(),
            "LOUDUSDT-1m-2025-12-31.zip": " \n",
            "GOODUSDT-1m-2026-01-01.zip": f"\n\x0b\t{valid_body}",
        }
        if name != "LONELYUSDT-1m-2026-01-01.zip":
            rows.append(
                archive
                | {
                    "file_name": f"{name}.CHECKSUM",
                    "body": body_overrides.get(name, valid_body),
                }
            )
    return [row | {"landed_at": END - 50 * MINUTE} for row in rows]


def _make_history_files():
    header = ",".join(CSV_COLUMNS)
    valid_lines = [
        f"{END - hours_ago * HOUR},1.5,2,1,1.25,3,4.5,8.0,1,2,X,0.1,1e-7"
        for hours_ago in range(60, 0, -1)
    ]
    lines_by_file = {
        "OLD-USDT.csv": [
            f"{header},stop[50_-0.9],stop[0.03_-0.03]",
            *(f"{line},-1.0," for line in valid_lines),
        ],
        "雾岚-USDT.csv": [
            f"{header}\r",
            *(f"{line}\r" for line in valid_lines),
            valid_lines[-1][:40],
        ],
        "MOVED-USDT.csv": [
            f"stop[1_-1],close,other,{TIME_COLUMN},trade_num,stop[0.1_-0.1]",
            "2,inf,x,2025-01-01 00:00:00,9007199254740993,0",
            "1,-inf,x,2025-01-01 01:00:00,8.5,0.5",
            "",
            "1,5,x,2025-01-01 02:00:00,1,1",
            "1e0,NaN,x,2025-01-01 02:00:00,1e2,",
            "1,text,x,2025-01-01 03:30:15,inf,nan",
            "1,1,x,2025-02-30 00:00:00,1,1",
            "1,1,x,2025-1-1 00:00:00,1,1",
            "1,1,x,2025-01-01 02:00:00,1,1,1",
        ],
        "BARE-USDT.csv": [],
        "CUT-USDT.csv": [f"{header},stop[0.2_-0.2]"],
        "NOTES.txt": [header, *valid_lines],
    }
    contents = {
        name: "\n".join(['虚构,"样本"', *lines]).encode("gbk")
        for name, lines in lines_by_file.items()
    }
    contents["BROKEN-USDT.csv"] = contents["OLD-USDT.csv"] + b"\n\xff\xff"
    contents["VOID-USDT.csv"] = b""
    return [
        {"market": "spot", "file_name": name, "content": data}
        for name, data in contents.items()
    ]


def _make_live_history_files():
    """Return files with extra columns, for series that end before and after the sentinel series."""

    def make_content(hours_back):
        lines = (
            f" padded ,{END - hours_ago * HOUR},1.50,007,,甲,1"
            for hours_ago in hours_back
        )
        header = f"note,{TIME_COLUMN},close,load.no,Close,备注,stop[manual]"
        return "\n".join(["banner", header, *lines]).encode("gbk")

    hour_ranges = {
        "GOOD": range(400, 300, -1),
        "S2": range(120, -30, -1),
        "CUT": range(90, 10, -1),
    }
    extra_files = {
        f"{base}-USDT.csv": make_content(hours_back)
        for base, hours_back in hour_ranges.items()
    }
    return [
        row for row in _make_history_files() if row["file_name"] not in extra_files
    ] + [
        {"market": "spot", "file_name": name, "content": data}
        for name, data in extra_files.items()
    ]


def _make_catalog_responses(rng, archives):
    fixed_symbols = sorted({row["file_name"].partition("-")[0] for row in archives})
    fixed_symbols += [
        "LONGUSDT",
        "SPARSEUSDT",
        "FUTUREUSDT",
        "USDT",
        "ETHBTC",
        "lowusdt",
        "PADUSDT ",
    ]
    responses = []
    for market in ("spot", "swap", "unsettled"):
        for hours_ago in (1_400, 1_320, 200, 100.5, 50, 20):
            listed_symbols = fixed_symbols + rng.choices(
                ["S1USDT", "S5USDT", "S7USDT", "LONGUSDT"], k=4
            )
            statuses = ["TRADING", "TRADING", "BREAK", "trading", "ABSENT", None]
            entries = [
                {"symbol": symbol, "status": rng.choice(statuses)}
                for symbol in listed_symbols
            ]
            entries[3:3] = [
                None,
                7,
                "text",
                [entries[0]],
                {"symbol": 5},
                {"status": "TRADING"},
            ]
            for page in (entries, entries[-2:]):
                responses.append(
                    (
                        market,
                        hours_ago,
                        json.dumps({"other": {"symbols": 1}, "symbols": page}),
                    )
                )
        valid_body = '{"symbols": [{"symbol": "GHOSTUSDT"}]}'
        malformed_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-1],
            valid_body + " x",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
        ]
        responses += [
            (market, 1, body)
            for body in [*malformed_bodies, '{"symbols": []}', '{"symbols": {}}']
        ]
    return [
        {
            "response_id": response_id,
            "market": market,
            "fetched_at": END - hours_ago * HOUR,
            "body": body,
        }
        for response_id, (market, hours_ago, body) in enumerate(responses)
    ]


def _make_log_entry(rng):
    return {
        "run_date": date(2026, 1, rng.randint(1, 3)),
        "market": rng.choice(["spot", "swap"]),
        "file_name": rng.choice(
            ["nodash", *(f"S{index}USDT-1m-2025-12.zip" for index in range(20))]
        ),
        "attempt": rng.choice([1, 1, 2, 3, 10]),
    }


def _make_download_attempts(rng):
    rows = [
        _make_log_entry(rng)
        | {
            "try_id": try_id,
            "tried_at": END - rng.choice([0, 1, 10, 11, 5_000]) * MINUTE,
            "http_status": rng.choice([200, 404, 503, None, None]),
            "error_text": rng.choice([None, "cut off"]),
        }
        for try_id in range(300)
    ]
    return rows + rows[:40]


def _make_checksum_checks(rng):
    rows = [
        _make_log_entry(rng)
        | {
            "check_id": check_id,
            "checked_at": END,
            "file_digest": rng.choice(["ab", "ab", "ab", None]),
            "listed_digest": rng.choice(["ab", "ab", "AB", None]),
        }
        for check_id in range(200)
    ]
    return rows + rows[:40]
