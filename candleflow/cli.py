"""Keep an hourly history of market candles up to date, and run queries on it."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from candleflow.functions import barriers, clock
from candleflow.functions.barriers import BarrierGrid
from candleflow.functions.names import SymbolFilter
from candleflow.operators.backfill import build_archive_manifest
from candleflow.plans import markets, merge, refresh
from candleflow.plans.acquire import Selection, acquire, plan_series
from candleflow.plans.repair import repair_store
from candleflow.plans.transform import WAVE_BYTES, transform
from candleflow.plans.workspace import Workspace
from candleflow.queries import (
    archives,
    catalog,
    history,
    labels,
    minutes,
    models,
    research,
    streams,
)
from candleflow.sources import banner_csv
from candleflow.sources.download import Fetcher, HttpSource, MirrorSource
from candleflow.sources.store import MAX_ROWS_PER_STEP, Store
from candleflow.streaming.landing import ingest_archives, get_unresolved_rejects
from candleflow.streaming.runner import Schedule

Arguments = argparse.Namespace


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            archives,
            minutes,
            labels,
            history,
            research,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _market_value(text: str) -> tuple[str, str]:
    market, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(
            "expected a market, an equals sign and a value"
        )
    return market, value


def _per_market_kwargs(value_name: str) -> dict:
    return {
        "type": _market_value,
        "action": "append",
        "metavar": f"MARKET={value_name}",
    }


def _workspace_option(parser: argparse.ArgumentParser) -> None:
    help_text = "folder of this run; give it again to resume"
    parser.add_argument("--workspace", required=True, help=help_text)


def _market_options(parser: argparse.ArgumentParser) -> None:
    _workspace_option(parser)
    parser.add_argument(
        "--markets", nargs="+", help="markets to work on (default: all)"
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    _market_options(parser)
    add = parser.add_argument
    add(
        "--allow",
        nargs="+",
        default=(),
        help="symbols that only look like leveraged tokens",
    )


def _history_options(parser: argparse.ArgumentParser) -> None:
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--store", help="Parquet store of the history")
    location_group.add_argument(
        "--history-files", help="folder of legacy GBK history files"
    )
    _add_retention_option(parser)
    parser.add_argument("--banner", default=banner_csv.DEFAULT_BANNER)


def _conversion_options(parser: argparse.ArgumentParser) -> None:
    _store_option(parser)
    parser.add_argument("--history-files", required=True)
    parser.add_argument("--banner", default=banner_csv.DEFAULT_BANNER)


def _store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True)
    _add_retention_option(parser)


def _add_retention_option(parser: argparse.ArgumentParser) -> None:
    help_text = "hours for which a store's replaced files stay readable for other jobs"
    parser.add_argument("--retention-hours", type=float, default=0, help=help_text)


def _compact_options(parser: argparse.ArgumentParser) -> None:
    help_text = "share of replaced rows that a file may keep (default: none)"
    parser.add_argument("--dead-share", type=float, default=0, help=help_text)
    help_text = (
        "rows to move between commits; fewer lose less to a stop or another writer"
    )
    parser.add_argument(
        "--step-rows", type=int, default=MAX_ROWS_PER_STEP, help=help_text
    )


def _ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--minutes", required=True, help="folder of the minute table")
    parser.add_argument("--every", help="keep running, with a pause such as '1 minute'")
    help_text = "bytes of archives to ingest at once; a stop costs one such wave"
    parser.add_argument("--wave-bytes", type=int, default=WAVE_BYTES, help=help_text)


def _source_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--base-url",
        required=True,
        help="root of a market's archives",
        **_per_market_kwargs("URL"),
    )
    add("--mirror", help="read archives from this folder instead of their URLs")
    add("--proxy", help="proxy for HTTP and HTTPS")
    add("--fetch-tasks", type=int, help="limit on the tasks that download at once")


def _plan_options(parser: argparse.ArgumentParser) -> None:
    _source_options(parser)
    add = parser.add_argument
    add("--catalogs", required=True, help="folder of saved catalog responses")
    add(
        "--catalog-url",
        default=[],
        help="fetch and save a catalog first",
        **_per_market_kwargs("URL"),
    )
    add("--as-of", type=date.fromisoformat, default=datetime.now(timezone.utc).date())
    add("--first-symbols", type=int, help="trial run with this many symbols per market")
    add(
        "--sentinel",
        help="dashed symbol that sets the watermark",
        **_per_market_kwargs("SYMBOL"),
    )


def _horizon_option(parser: argparse.ArgumentParser) -> None:
    help_text = (
        "holding limit of the labels in hours, which also sets how many days are redone"
    )
    parser.add_argument(
        "--horizon", type=int, default=barriers.DEFAULT_HORIZON, help=help_text
    )


def _unit_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--time-unit", choices=clock.TICKS_PER_SECOND, default="ms")


def _grid_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--profits", nargs="+", type=float, default=barriers.DEFAULT_TAKE_PROFITS
    )
    parser.add_argument(
        "--losses", nargs="+", type=float, default=barriers.DEFAULT_STOP_LOSSES
    )
    _horizon_option(parser)


def _transform_options(parser: argparse.ArgumentParser) -> None:
    _grid_options(parser)
    parser.add_argument("--labels", action=argparse.BooleanOptionalAction, default=True)
    _unit_option(parser)


def _query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )


def _build_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, retention=timedelta(hours=args.retention_hours))


def _build_barrier_grid(args: Arguments) -> BarrierGrid:
    return BarrierGrid(tuple(args.profits), tuple(args.losses), args.horizon)


def _build_symbol_filter(args: Arguments) -> SymbolFilter:
    return SymbolFilter(allowed=tuple(args.allow))


def _build_selection(args: Arguments) -> Selection:
    sentinels = dict(args.sentinel) if args.sentinel else None
    return Selection(
        args.markets, _build_symbol_filter(args), args.first_symbols, sentinels
    )


def _build_http_source(args: Arguments) -> HttpSource:
    return HttpSource(
        dict.fromkeys(("http", "https"), args.proxy) if args.proxy else None
    )


def _build_fetcher(args: Arguments) -> Fetcher:
    return Fetcher(
        MirrorSource(args.mirror) if args.mirror else _build_http_source(args),
        tasks=args.fetch_tasks,
    )


def _build_upstream(spark: SparkSession, args: Arguments) -> refresh.Upstream:
    for market, url in args.catalog_url:
        markets.save_catalog(
            Fetcher(_build_http_source(args)), market, url, args.catalogs
        )
    fetcher = _build_fetcher(args)
    settings = markets.market_settings(spark, dict(args.base_url), args.as_of, fetcher)
    return refresh.Upstream(
        markets.read_saved_catalogs(spark, args.catalogs), settings, fetcher
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """run all three stages"""
    upstream = _build_upstream(spark, args)
    transform_config = refresh.Recipe(
        _build_barrier_grid(args), args.labels, args.time_unit
    )
    refresh_args = (
        Workspace(spark, args.workspace),
        _build_selection(args),
        transform_config,
    )
    if args.store:
        return refresh.refresh_from_source(
            upstream, _build_store(spark, args), *refresh_args
        )
    return refresh.refresh_files_from_source(
        upstream, args.history_files, *refresh_args, args.banner
    )


def _acquire(spark: SparkSession, args: Arguments) -> DataFrame:
    """stage one: fetch and verify the archives that the history lacks"""
    upstream = _build_upstream(spark, args)
    workspace = Workspace(spark, args.workspace)
    if args.store:
        stored_df = refresh.read_part_ends(_build_store(spark, args))
    else:
        stored_df = refresh.read_file_closes(
            spark, args.history_files, _build_selection(args)
        )
    plan_df = plan_series(
        upstream.responses,
        stored_df,
        upstream.settings,
        _build_selection(args),
        args.horizon,
        workspace,
    )
    results_df = acquire(
        build_archive_manifest(plan_df), upstream.fetcher, workspace, args.markets
    )
    return results_df.groupBy("market", "status", "verdict").count()


def _transform(spark: SparkSession, args: Arguments) -> DataFrame:
    """stage two: turn the landed archives into staged hours"""
    workspace = Workspace(spark, args.workspace)
    states_df = transform(
        workspace, args.markets, _build_barrier_grid(args), args.labels, args.time_unit
    )
    return states_df.groupBy("market", "state").count()


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """stage three: merge the staged hours into the history"""
    workspace = Workspace(spark, args.workspace)
    symbol_filter = _build_symbol_filter(args)
    if args.store:
        staged_batches = workspace.staging.read(args.markets)
        return merge.merge_into_store(
            staged_batches, _build_store(spark, args), workspace.audit, symbol_filter
        )
    return merge.merge_into_files(
        workspace, args.history_files, args.markets, symbol_filter, args.banner
    )


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """rebuild the holes inside a store, and count the hours that stay unrepaired"""
    store = _build_store(spark, args)
    workspace = Workspace(spark, args.workspace)
    repair_args = (
        args.markets,
        _build_symbol_filter(args),
        _build_barrier_grid(args),
        args.time_unit,
    )
    unrepaired_df = repair_store(
        store, _build_fetcher(args), dict(args.base_url), workspace, *repair_args
    )
    return unrepaired_df.groupBy("market", "symbol").count()


def _relabel(spark: SparkSession, args: Arguments) -> None:
    """add the labels of a barrier grid to a whole store"""
    snapshot = _build_store(spark, args).snapshot()
    merge.relabel(snapshot.read(), snapshot, _build_barrier_grid(args))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """move a store's live rows out of wasteful files, and print the paths that can be deleted"""
    for path in (
        _build_store(spark, args).compact(args.dead_share, args.step_rows).expired
    ):
        print(path)


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """enter the files that others have landed, replaced or removed in the arrival log"""
    states_df = Workspace(spark, args.workspace).arrivals.reconcile(args.markets)
    return states_df.groupBy("market", "state").count()


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """append the bars of newly logged archives to a minute table, and show the rejected ones"""
    workspace = Workspace(spark, args.workspace)
    rejects_path = workspace.path("ingest/rejects")
    progress_path = workspace.path("ingest/progress")
    arrival_log = workspace.arrivals
    stream_config = Schedule(progress_path, args.every)
    ingest_archives(
        arrival_log, args.minutes, rejects_path, stream_config, args.wave_bytes
    ).awaitTermination()
    return get_unresolved_rejects(spark, rejects_path)


def _import(spark: SparkSession, args: Arguments) -> None:
    """load legacy history files into a store"""
    audit = Workspace(spark, args.workspace).audit
    merge.import_files(
        args.history_files, _build_store(spark, args), audit, args.markets
    )


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """write a store as legacy history files"""
    audit = Workspace.create(spark, "export").audit
    history_df = _build_store(spark, args).read()
    results_df = merge.export_files(history_df, args.history_files, audit, args.banner)
    if not (skipped_df := audit.read("skipped_series")).isEmpty():
        skipped_df.show()
    return results_df


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """run a ready-made query on a data folder"""
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    return result_df.write.parquet(args.output) if args.output else result_df


_COMMANDS = {
    "refresh": (
        _refresh,
        _run_options,
        _plan_options,
        _history_options,
        _transform_options,
    ),
    "acquire": (
        _acquire,
        _run_options,
        _plan_options,
        _history_options,
        _horizon_option,
    ),
    "transform": (_transform, _run_options, _transform_options),
    "merge": (_merge, _run_options, _history_options),
    "repair": (
        _repair,
        _run_options,
        _source_options,
        _store_option,
        _grid_options,
        _unit_option,
    ),
    "relabel": (_relabel, _store_option, _grid_options),
    "compact": (_compact, _store_option, _compact_options),
    "reconcile": (_reconcile, _market_options),
    "ingest": (_ingest, _workspace_option, _ingest_options),
    "import": (_import, _run_options, _conversion_options),
    "export": (_export, _conversion_options),
    "query": (_query, _query_options),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its report. Raises if a stage fails."""
    parser = argparse.ArgumentParser(prog="candleflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    args = parser.parse_args(argv)
    report_df = args.run(SparkSession.builder.appName("candleflow").getOrCreate(), args)
    if report_df is not None:
        report_df.show()
