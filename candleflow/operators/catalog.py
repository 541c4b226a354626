"""Instrument catalog: parse snapshots, select the symbol universe and track status history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions import clock, names
from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.skew import top_n_per_group
from candleflow.operators.timeline import HOURS, Timeline, running_last
from candleflow.runtime import checkpoint, checkpoint_and_coalesce
from candleflow.schema import BAR_KEY, SERIES_KEY, TIME_COLUMN

TRADING = "TRADING"
# UNKNOWN: the symbol is listed without a status. ABSENT: the symbol is no longer listed.
UNKNOWN = "UNKNOWN"
ABSENT = "ABSENT"

SNAPSHOT_KEY = ("market", "fetched_at")

# Entries are parsed individually so that one malformed entry does not invalidate the others. Their
# fields are VARIANT because a STRING field would also accept numbers.
RESPONSE_SCHEMA = "symbols ARRAY<STRING>"
ENTRY_SCHEMA = "symbol VARIANT, status VARIANT"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_entries(responses_df: DataFrame) -> DataFrame:
    parsed = F.from_json(
        "body",
        f"{RESPONSE_SCHEMA}, malformed STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )
    # The parser stops after the first JSON value. Wrap the body in an array to reject trailing text.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    )
    return responses_df.select("*", F.inline(F.array(parsed))).withColumn(
        "symbols",
        F.when(F.col("malformed").isNull() & is_single_value, F.col("symbols")),
    )


def unreadable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses that are not complete JSON objects with a ``symbols`` array."""
    return (
        _with_entries(responses_df)
        .filter(F.col("symbols").isNull())
        .select(*responses_df.columns)
    )


def _nullify_string_entries() -> Column:
    """Return ``symbols`` with every JSON string element replaced by null.

    After parsing, a string containing JSON is indistinguishable from an object. Its quotes must be
    escaped, so it has none left once the body's escape sequences are masked. Parsing as VARIANT
    would also distinguish the two, but any duplicate key would then invalidate the whole response.
    """
    masked_entries = F.from_json(
        F.regexp_replace("body", r"\\.", "_"), RESPONSE_SCHEMA
    )["symbols"]
    object_entries = F.zip_with(
        "symbols",
        masked_entries,
        lambda entry, masked: F.when(masked.contains('"'), entry),
    )
    return F.when(F.col("body").contains("\\"), object_entries).otherwise(
        F.col("symbols")
    )


def parse_catalog_entries(responses_df: DataFrame) -> DataFrame:
    """Parse saved responses into one row per listed instrument, with its array ``position``."""
    string_cols = (
        F.when(F.schema_of_variant(name) == "STRING", F.col(name).cast("string")).alias(
            name
        )
        for name in ("symbol", "status")
    )
    entries = F.posexplode_outer(_nullify_string_entries()).alias("position", "entry")
    return (
        _with_entries(responses_df)
        .select("response_id", *SNAPSHOT_KEY, entries)
        .select(
            "*",
            F.inline(F.array(F.from_json("entry", ENTRY_SCHEMA, _STRICT_JSON_OPTIONS))),
        )
        .select("response_id", "position", *SNAPSHOT_KEY, *string_cols)
        .filter(F.col("symbol").isNotNull())
    )


def get_snapshot_listings(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries by snapshot and symbol, keeping the status of the last entry."""
    return entries_df.groupBy("symbol", *SNAPSHOT_KEY).agg(
        F.max_by("status", F.struct("response_id", "position")).alias("status")
    )


def get_latest_listings(entries_df: DataFrame) -> DataFrame:
    """Return the listings from each market's latest non-empty snapshot."""
    entries_df = checkpoint_and_coalesce(entries_df)
    # Safe to broadcast: one row per market, regardless of catalog size.
    latest_df = entries_df.groupBy("market").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return get_snapshot_listings(
        entries_df.join(F.broadcast(latest_df), list(SNAPSHOT_KEY), "left_semi")
    )


def select_symbol_universe(
    listings_df: DataFrame, symbol_filter: SymbolFilter = DEFAULT_FILTER
) -> DataFrame:
    """Select the series to maintain, regardless of status so delisted symbols keep their history."""
    symbol = F.col("symbol")
    return listings_df.filter(symbol_filter.is_wanted(symbol)).select(
        *SERIES_KEY, names.dashed(symbol).alias("dashed_symbol"), "status"
    )


def filter_active_symbols(listings_df: DataFrame) -> DataFrame:
    """Return the listings that are priced in the quote asset and have status ``TRADING``."""
    is_active = names.has_quote_asset(F.col("symbol")) & (F.col("status") == TRADING)
    return listings_df.filter(is_active).select(*SERIES_KEY, "fetched_at")


def first_symbols(universe_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` symbols per market in code point order, for a trial run."""
    return top_n_per_group(universe_df, ["market"], ["symbol"], limit)


def compute_universe_counts(
    listings_df: DataFrame, symbol_filter: SymbolFilter = DEFAULT_FILTER
) -> DataFrame:
    """Count the symbols remaining after each filter, per snapshot."""
    symbol = F.col("symbol")
    is_wanted = symbol_filter.is_wanted(symbol)
    return listings_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("listed"),
        F.count_if(names.has_quote_asset(symbol)).alias("usdt_quoted"),
        F.count_if(is_wanted).alias("wanted"),
        F.count_if(is_wanted & (F.col("status") == TRADING)).alias("wanted_trading"),
    )


def build_status_intervals(listings_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals from each symbol's consecutive snapshots in the same ``state``.

    Each listing emits a state event for its own snapshot, plus an ``ABSENT`` event if the symbol is
    missing from the next one. This avoids a cross join of symbols and snapshots, and each window
    partition holds at most one row per snapshot.
    """
    listings_df = checkpoint(listings_df)
    market_window = Window.partitionBy("market").orderBy("fetched_at")
    snapshots_df = (
        listings_df.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(market_window),
                "next_at": F.lead("fetched_at").over(market_window),
                "total": F.count("*").over(Window.partitionBy("market")),
            }
        )
    )
    snapshot_num = F.col("number")
    state = F.col("state")
    series_window = Window.partitionBy("symbol", "market").orderBy("number")
    is_absent_next = (
        ~F.lead(snapshot_num).over(series_window).eqNullSafe(snapshot_num + 1)
    )
    interval_end = F.coalesce(
        F.lead(snapshot_num).over(series_window), F.col("total") + 1
    )
    state_events = F.stack(
        F.lit(2),
        *(snapshot_num, "fetched_at", F.coalesce("status", F.lit(UNKNOWN))),
        *(snapshot_num + 1, "absent_from", F.lit(ABSENT)),
    )
    return (
        listings_df.join(snapshots_df, list(SNAPSHOT_KEY))
        .withColumn("absent_from", F.when(is_absent_next, F.col("next_at")))
        .select(
            *SERIES_KEY, "total", state_events.alias("number", "valid_from", "state")
        )
        .filter(F.col("valid_from").isNotNull())
        .withColumn("is_change", ~F.lag(state).over(series_window).eqNullSafe(state))
        .filter("is_change")
        .select(
            *SERIES_KEY,
            "valid_from",
            F.lead("valid_from").over(series_window).alias("valid_to"),
            state,
            (interval_end - snapshot_num).alias("snapshots"),
        )
    )


def with_listing_state(history_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each stored hour to the listing state known at the start of that hour.

    State changes and hours are unioned into one timeline, where a change sorts before an hour with
    the same timestamp.
    """
    ticks_per_second = 2 * clock.TICKS_PER_SECOND["us"]
    timeline = Timeline(
        SERIES_KEY,
        "tick",
        block_size=HOURS.block_size * HOURS.seconds * ticks_per_second,
    )
    changes_df = checkpoint(
        intervals_df.select(
            "market",
            names.dashed(F.col("symbol")).alias("symbol"),
            (2 * F.unix_micros("valid_from")).alias("tick"),
            F.struct("state", F.col("valid_from").alias("state_since")).alias("change"),
        )
    )
    hourly_df = history_df.select(
        *BAR_KEY, (2 * F.unix_micros(TIME_COLUMN) + 1).alias("tick")
    )
    events_df = hourly_df.unionByName(changes_df, allowMissingColumns=True)
    return (
        timeline.carry(events_df, known=running_last(F.col("change")))
        .filter(F.col(TIME_COLUMN).isNotNull())
        .select(
            *BAR_KEY,
            "known.*",
            F.col("known.state").eqNullSafe(TRADING).alias("tradable"),
        )
    )
