"""Tests for parsing catalog responses and building the listing status history."""

import json

from candleflow.operators import catalog
from tests.builders import at, table
from tests.compare import records


def entries(spark, *bodies):
    rows = [
        {
            "response_id": response_id,
            "market": "spot",
            "fetched_at": at(response_id),
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    return catalog.parse_catalog_entries(table(spark, "catalog_responses", rows))


def test_parses_only_objects_with_string_symbol_and_preserves_array_positions(spark):
    double_encoded_entry = json.dumps('{"symbol": "GHOSTUSDT"}')
    elements = [
        double_encoded_entry,
        double_encoded_entry.replace('\\"', f"\\u{0x22:04x}"),
        '[{"symbol": "NESTEDUSDT"}]',
        "7",
        "null",
        r'{"symbol": "A\"\\AUSDT", "status": "TRADING"}',
        '{"symbol": 5}',
        '{"note": 1, "note": 2, "symbol": "BUSDT", "status": 3}',
    ]
    actual = records(
        entries(spark, f'{{"symbols": [{", ".join(elements)}]}}'), "position"
    )
    assert [(row["position"], row["symbol"], row["status"]) for row in actual] == [
        (5, 'A"\\AUSDT', "TRADING"),
        (7, "BUSDT", None),
    ]


def test_collapses_snapshots_into_status_intervals(spark):
    states = [
        {"status": "TRADING"},
        {"status": "TRADING"},
        {"status": "BREAK"},
        None,
        {},
    ]
    bodies = [
        json.dumps(
            {
                "symbols": [
                    {"symbol": "B"},
                    state if state is None else {"symbol": "A"} | state,
                ]
            }
        )
        for state in states
    ]
    intervals_df = catalog.build_status_intervals(
        catalog.get_snapshot_listings(entries(spark, *bodies))
    )
    actual = records(intervals_df.filter("symbol = 'A'"), "valid_from")
    assert [(row["state"], row["valid_from"], row["valid_to"]) for row in actual] == [
        ("TRADING", at(0), at(2)),
        ("BREAK", at(2), at(3)),
        ("ABSENT", at(3), at(4)),
        ("UNKNOWN", at(4), None),
    ]
