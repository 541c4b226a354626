"""Tests for reading and rewriting history files with labels kept as serialized text."""

from candleflow.schema import CSV_COLUMNS, HOURLY_COLUMNS, TIME_COLUMN
from candleflow.sources import banner_csv, files
from tests.builders import at, make_hourly_row, table
from tests.compare import assert_tables_equal, records

HEADER = f"stop[b],{TIME_COLUMN},note,stop[a],close,stop[b]"


def write_history_file(folder, symbol, lines):
    text = "\n".join(["banner", HEADER, *lines, ""])
    files.write_bytes(f"{folder}/spot/{symbol}.csv", text.encode(banner_csv.ENCODING))


def test_joined_read_matches_serialized_map_columns(spark, tmp_path):
    # Synthetic lines with unusual label formats, missing fields and an invalid timestamp.
    lines = [
        f"1,{at(0)},,-1.0,1.5,2",
        f",{at(1)},备注,,2.5,2",
        "",
        f"7e0,{at(2)},x,junk,3.5,2",
        f"1,{at(3)},short",
        "1,soon,,1,1,1",
    ]
    write_history_file(tmp_path, "RISING-USDT", lines)
    write_history_file(tmp_path, "MIXED-USDT", [*lines, f"2,{at(0)},,0,9.5,1"])
    write_history_file(tmp_path, "TWICE-USDT", [lines[0], f"0,{at(0)},,0,9.5,1"])

    serialized_df = banner_csv.read_history_files(spark, str(tmp_path), joined=True)
    map_df = banner_csv.read_history_files(spark, str(tmp_path))
    serialized_cols = map(banner_csv.joined_fields, ("labels", "other_fields"))
    assert_tables_equal(serialized_df, map_df.select(*HOURLY_COLUMNS, *serialized_cols))
    assert [row["labels"] for row in records(serialized_df, "symbol", TIME_COLUMN)] == [
        *("stop[a]=0;stop[b]=2", "", "stop[b]=7"),
        *("stop[a]=-1;stop[b]=1", "", "stop[b]=7"),
        "stop[a]=0;stop[b]=0",
    ]


def test_rewrite_aligns_lines_with_file_header(spark, tmp_path):
    existing_line = f"1,{at(0)},kept,-1.0,1.50,2"
    history_df = table(
        spark, "hourly_history", [make_hourly_row(at(0)), make_hourly_row(at(1))]
    ).drop("stop_6_3")
    is_existing = f"unix_seconds({TIME_COLUMN}) % 7200 = 0"
    layouts_df = spark.sql(
        f"""SELECT 'spot' AS market, 'AAA-USDT' AS symbol, split('{HEADER}', ',') AS header,
            array('stop[0.03_-0.03]') AS label_names"""
    )
    lines_df = history_df.selectExpr(
        "*", f"IF({is_existing}, '{existing_line}', NULL) AS line"
    )
    banner_csv.rewrite_history(lines_df, layouts_df, str(tmp_path))

    text = (tmp_path / "spot" / "AAA-USDT.csv").read_text(banner_csv.ENCODING)
    added_columns = [
        *(name for name in CSV_COLUMNS if name not in (TIME_COLUMN, "close")),
        "stop[0.03_-0.03]",
    ]
    assert text.splitlines()[1:] == [
        ",".join([HEADER, *added_columns]),
        existing_line + "," * len(added_columns),
        f",{at(1)},,,100.0,,100.0,100.0,100.0,2.0,200.0,1,1.0,100.0,AAA-USDT,100.0,100.0,0",
    ]
