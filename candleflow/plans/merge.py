"""Stage three: merge staged hourly bars into the history table or legacy history files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.barriers import DEFAULT_GRID, BarrierGrid, parse_label_columns
from candleflow.functions.names import DEFAULT_FILTER, SymbolFilter
from candleflow.operators.hours import exclude_leveraged_tokens
from candleflow.operators.labels import with_grid_labels
from candleflow.operators.merge import batch_version, replace_tail
from candleflow.operators.skew import join_lookup
from candleflow.plans.workspace import Workspace
from candleflow.runtime import checkpoint, coalesce_if_small, save_with_metrics
from candleflow.schema import CSV_COLUMNS, FILE, HOURLY_COLUMNS, SERIES_KEY, TIME_COLUMN
from candleflow.sources import banner_csv, files
from candleflow.sources.audit import AuditLog
from candleflow.sources.banner_csv import DEFAULT_BANNER, LINE_VALUES, HistoryScan
from candleflow.sources.store import Store
from candleflow.sources.versions import retried

# Maximum number of labels imported as dedicated columns, most frequent first.
MAX_LABEL_COLUMNS = 500


def merge_tails(
    batches_df: DataFrame, store: Store, symbols: SymbolFilter = DEFAULT_FILTER
) -> DataFrame:
    """Merge batches into a store and return the merged series keys. Leveraged tokens are skipped.

    Only the stored parts from each series' first new hour onward are read and rewritten, so the
    cost scales with batch size rather than history length. Earlier manifest segments are read only
    if they may contain a newer batch, which takes precedence over a late-arriving one. If another
    writer commits first, this raises ``ConcurrentWriteError`` and is safe to retry.
    """
    batches_df, metrics = save_with_metrics(
        exclude_leveraged_tokens(batches_df, symbols),
        checkpoint,
        rows=F.count("*"),
        first_chunk=F.min(store.chunk()),
        oldest=F.min(batch_version()),
    )
    starts_df = (
        coalesce_if_small(batches_df, metrics["rows"])
        .groupBy(*SERIES_KEY)
        .agg(F.min(TIME_COLUMN).alias("start"))
    )
    store, chunks = store.snapshot(), set()
    if metrics["rows"]:
        chunks = store.chunks(metrics["first_chunk"]) | store.chunks_staged_after(
            metrics["oldest"]
        )
    tail_parts_df = store.tails(starts_df, chunks) if store.exists() else None
    existing_df = (
        batches_df.limit(0) if tail_parts_df is None else store.read(tail_parts_df)
    )
    store.replace_parts(
        replace_tail(existing_df, batches_df),
        emptied=tail_parts_df,
        new_rows=metrics["rows"],
    )
    return starts_df.select(*SERIES_KEY)


def merge_sequentially(
    batches_df: DataFrame, store: Store, symbols: SymbolFilter = DEFAULT_FILTER
) -> None:
    """Replay a backlog as successive merges, where the n-th applies each series' n-th batch."""
    batches_df = exclude_leveraged_tokens(batches_df, symbols)
    batch_key = [*SERIES_KEY, "staged_at"]
    batch_rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("staged_at")
    )
    ranked_df = batches_df.select(*batch_key).distinct().withColumn("turn", batch_rank)
    ranked_df, metrics = save_with_metrics(
        ranked_df, checkpoint, last=F.zeroifnull(F.max("turn"))
    )
    for batch_number in range(1, metrics["last"] + 1):
        batch_keys_df = ranked_df.filter(F.col("turn") == batch_number)
        rows = join_lookup(
            batches_df, batch_keys_df, batch_key, "left_semi", spread_by=[TIME_COLUMN]
        )
        merge_tails(rows.select(*batches_df.columns), store, symbols)


def merge_into_store(
    batches_df: DataFrame,
    store: Store,
    audit: AuditLog,
    symbols: SymbolFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Replace the tail of each series that has a batch; no other rows are written.

    Returns the time range of each merged series, which is also appended to ``merged_series``. The
    merge is idempotent, even after an interruption, so it is retried on a concurrent write
    conflict.
    """
    merged_series_df = retried(lambda: merge_tails(batches_df, store, symbols))
    time_ranges_df = (
        store.parts()
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_time").alias("first_hour"),
            F.max("last_time").alias("last_hour"),
            F.sum("rows").alias("stored_hours"),
        )
    )
    report_df = checkpoint(
        time_ranges_df.join(
            merged_series_df.hint("merge"), list(SERIES_KEY), "left_semi"
        )
    )
    audit.append("merged_series", report_df)
    return report_df


def scan_history_files(
    listing_df: DataFrame, audit: AuditLog, values: Sequence[str] = LINE_VALUES
) -> HistoryScan:
    """Parse history files, and append invalid files and lines to ``history_rejects``."""
    scan = HistoryScan(listing_df, values)
    audit.append("history_rejects", scan.rejects)
    return scan


def import_files(
    folder: str,
    store: Store,
    audit: AuditLog,
    markets: Sequence[str] | None = None,
    label_columns: int = MAX_LABEL_COLUMNS,
) -> None:
    """Load history files into a store, with a dedicated column for each of the most common labels.

    The remaining labels, labels that do not parse as a barrier pair, and user-added columns are
    stored as strings in the ``other_fields`` map and written back on export.
    """
    scan = scan_history_files(
        banner_csv.list_history_files(store.spark, folder, markets), audit
    )
    extra_headers = F.explode(F.array_except("header", F.lit(list(CSV_COLUMNS)))).alias(
        "name"
    )
    header_counts_df = checkpoint(
        scan.headers.select(extra_headers).groupBy("name").count()
    )
    ranked_labels_df = header_counts_df.filter(
        F.col("name").startswith("stop[")
    ).orderBy(F.desc("count"), "name")
    pairs = parse_label_columns(
        sorted(row.name for row in ranked_labels_df.take(label_columns))
    )
    column_mapping = {
        name: pair.column for name, pair in pairs.items() if name == pair.header
    }

    values = [
        F.try_element_at("labels", F.lit(name)).alias(column)
        for name, column in column_mapping.items()
    ]
    if header_counts_df.count() > len(column_mapping):
        unmapped_labels = F.map_filter(
            "labels",
            lambda name, value: ~name.isin(*column_mapping) & value.isNotNull(),
        )
        other_fields = F.map_concat(
            "other_fields", unmapped_labels.cast("MAP<STRING, STRING>")
        )
        values.append(other_fields.alias("other_fields"))
    store.replace(scan.rows.select(*HOURLY_COLUMNS, *values))


def export_files(
    history_df: DataFrame, folder: str, audit: AuditLog, banner: str = DEFAULT_BANNER
) -> DataFrame:
    """Export a history as legacy files and return the write result for each file."""
    return banner_csv.export_history(
        _filter_exportable_series(history_df, audit), folder, banner
    )


def _filter_exportable_series(rows: DataFrame, audit: AuditLog) -> DataFrame:
    """Keep rows of series with a valid file name; log the other series to ``skipped_series``."""
    invalid_series_df = (
        rows.filter(~banner_csv.has_valid_file_name()).select(*SERIES_KEY).distinct()
    )
    audit.append(
        "skipped_series", invalid_series_df.withColumn("reason", F.lit(files.BAD_NAME))
    )
    return rows.filter(banner_csv.has_valid_file_name())


def merge_into_files(
    workspace: Workspace,
    folder: str,
    markets: Sequence[str] | None = None,
    symbols: SymbolFilter = DEFAULT_FILTER,
    banner: str = DEFAULT_BANNER,
) -> DataFrame:
    """Merge staged batches into the history files in ``folder``; return per-file write results.

    A rewritten file keeps its existing columns and gains any new batch columns. Files without a
    batch are not opened. An unreadable file is backed up to the workspace before it is replaced.
    """
    batches_df = exclude_leveraged_tokens(workspace.staging.read(markets), symbols)
    series_df = checkpoint(
        exclude_leveraged_tokens(workspace.staging.layouts(markets), symbols)
    )
    series_df = _filter_exportable_series(series_df, workspace.audit)

    listing_df = banner_csv.list_history_files(workspace.spark, folder, markets)
    listing_df = listing_df.join(series_df, list(SERIES_KEY), "left_semi")
    scan = scan_history_files(listing_df, workspace.audit, ["line"])
    unreadable_df = scan.rejects.filter(F.col("line_no").isNull())
    if not unreadable_df.isEmpty():
        backup_df = listing_df.join(unreadable_df, list(FILE), "left_semi")
        files.write_files(backup_df, workspace.path("unreadable_history"))

    layouts_df = series_df.join(scan.headers, list(SERIES_KEY), "left")
    write_results_df = banner_csv.rewrite_history(
        replace_tail(scan.rows, batches_df), layouts_df, folder, banner
    )
    workspace.audit.append("merged_files", write_results_df.drop("banner", "header"))
    return write_results_df


def relabel(
    history_df: DataFrame, store: Store, grid: BarrierGrid = DEFAULT_GRID
) -> None:
    """Overwrite the store with ``history_df``, usually a snapshot, labelled with a new grid.

    Bar values and labels from other grids are preserved.
    """
    store.replace(checkpoint(with_grid_labels(history_df, grid)))
