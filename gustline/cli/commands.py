"""CLI command handlers. Each passes its options to a library job and returns the report."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from gustline.cli.names import DASHBOARDS, QUERIES, STREAMS
from gustline.cli.options import RAW_FILE_OPTIONS, SERVING_OPTIONS, CommandContext
from gustline.plans.archive import archive_files
from gustline.plans.backfill import IncrementalTable
from gustline.plans.curate import curate
from gustline.plans.end_to_end import PipelineRun
from gustline.plans.extracts import refresh_extracts
from gustline.plans.fetch import fetch, http_service
from gustline.plans.history import write_history
from gustline.plans.ingest import ingest
from gustline.plans.merge import merge_updates, build_serving_updates
from gustline.plans.migrate import migrate_snapshots
from gustline.plans.preview import preview
from gustline.plans.publish import publish
from gustline.plans.quarantine import quarantine_files, quarantine_hours
from gustline.plans.repair import repair_hours
from gustline.plans.rescore import rescore
from gustline.plans.retention import save_expiring_rows
from gustline.plans.run_log import RunLog
from gustline.plans.star_export import export_model
from gustline.reports.feed import find_due_airports
from gustline.sources.counting import write_parquet
from gustline.sources.tables import read_parquet
from gustline.sources.versions import VersionStore

CommandHandler = Callable[[CommandContext], dict]


@dataclass(frozen=True)
class Command:
    """A command's handler and the names of the options it accepts."""

    work: CommandHandler
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command(
    "fetch", "--url-template", "--out", "--airports", "--connections", "--due-after"
)
def _fetch(ctx: CommandContext) -> dict:
    """Call the weather API once per airport (optionally only those due) and store the responses."""
    options, airports = ctx.options, ctx.airports()
    if options.due_after is not None:
        previous_responses = read_parquet(ctx.spark, options.due_after, "api_responses")
        airports = find_due_airports(airports, previous_responses).select(
            *airports.columns
        )
    service = http_service(options.url_template)
    return {"responses": fetch(airports, service, options.out, options.connections)}


@_register_command("ingest", "--responses", "--raw", "--call-log")
def _ingest(ctx: CommandContext) -> dict:
    """Write each valid response to the landing zone as a raw JSON file."""
    call_logs = VersionStore(ctx.spark, ctx.options.call_log)
    return asdict(ingest(ctx.responses(), ctx.zone(), call_logs))


@_register_command("curate", *RAW_FILE_OPTIONS, "--snapshots", "--airports", "--target")
def _curate(ctx: CommandContext) -> dict:
    """Transform the raw files into a new snapshot of scored airport hours."""
    files = ctx.raw_files()
    target_rows = ctx.options.target
    return asdict(curate(files, ctx.airports(), ctx.snapshots(), target_rows))


@_register_command("create-table", *SERVING_OPTIONS)
def _create_table(ctx: CommandContext) -> dict:
    """Create the serving table if it does not exist. Existing rows are preserved."""
    return {"rows": ctx.serving_table().read().count()}


@_register_command("publish", "--snapshots", "--run-ts", "--vet", *SERVING_OPTIONS)
def _publish(ctx: CommandContext) -> dict:
    """Overwrite the serving table with a snapshot."""
    options, table = ctx.options, ctx.serving_table()
    return asdict(publish(ctx.snapshots(), table, options.run_ts, options.limits))


@_register_command(
    "run",
    "--run-dir",
    "--responses",
    "--raw",
    "--inventory",
    "--earlier-archive",
    "--snapshots",
    "--airports",
    "--target",
    "--vet",
    *SERVING_OPTIONS,
)
def _run(ctx: CommandContext) -> dict:
    """Ingest, curate and publish, resuming where an interrupted run left off."""
    options = ctx.options
    stores = ctx.zone(), ctx.snapshots(), ctx.serving_table()
    settings = options.target, options.limits, ctx.earlier_files()
    run = PipelineRun(ctx.spark, options.run_dir, *stores, *settings)
    return asdict(run.execute(ctx.responses(), ctx.airports()))


@_register_command("refresh", "--out", *SERVING_OPTIONS)
def _refresh(ctx: CommandContext) -> dict:
    """Rebuild the dashboard extracts from the serving table."""
    extracts = VersionStore(ctx.spark, ctx.options.out)
    return {"folder": refresh_extracts(ctx.serving_table().read(), extracts)}


@_register_command("export", "--out", *SERVING_OPTIONS)
def _export(ctx: CommandContext) -> dict:
    """Rebuild the serving table's star schema export: facts, sites, conditions and calendar."""
    exports = VersionStore(ctx.spark, ctx.options.out)
    return asdict(export_model(ctx.serving_table().read(), exports))


@_register_command("merge", "--hours", "--airports", *SERVING_OPTIONS)
def _merge(ctx: CommandContext) -> dict:
    """Upsert the latest forecast for each airport hour into the serving table."""
    updates = build_serving_updates(ctx.hours(), ctx.airports())
    return asdict(merge_updates(ctx.serving_table(), updates))


@_register_command("backfill", *RAW_FILE_OPTIONS, "--out", "--airports")
def _backfill(ctx: CommandContext) -> dict:
    """Incrementally load new and late-arriving raw files into a table partitioned by day."""
    table = IncrementalTable(ctx.spark, ctx.options.out)
    if ctx.options.from_archive:
        return asdict(table.load(ctx.raw_files(), ctx.airports()))
    return asdict(table.load(ctx.raw_paths(), ctx.airports(), ctx.zone()))


@_register_command("archive", "--raw", "--archive")
def _archive(ctx: CommandContext) -> dict:
    """Compact raw files that are not yet archived into large Parquet files."""
    return {"files_added": archive_files(ctx.zone().read(), ctx.options.archive)}


@_register_command("check-files", *RAW_FILE_OPTIONS, "--quarantine")
def _check_files(ctx: CommandContext) -> dict:
    """Copy raw files to quarantine if curation would drop or corrupt their hourly records."""
    return asdict(quarantine_files(ctx.raw_files(), ctx.options.quarantine))


@_register_command("check-hours", "--hours", "--out", "--quarantine")
def _check_hours(ctx: CommandContext) -> dict:
    """Validate hourly forecasts and split them into valid and quarantined rows."""
    options = ctx.options
    return asdict(quarantine_hours(ctx.hours(), options.out, options.quarantine))


@_register_command("repair", "--hours", "--out", "--airports")
def _repair(ctx: CommandContext) -> dict:
    """Repair rounded coordinates, misspelled conditions and temperatures reported in kelvin."""
    return asdict(repair_hours(ctx.hours(), ctx.airports(), ctx.options.out))


@_register_command("history", "--hours", "--out", "--airports")
def _history(ctx: CommandContext) -> dict:
    """Write the change history of forecast severity for each airport hour."""
    table = VersionStore(ctx.spark, ctx.options.out)
    history_df = write_history(ctx.hours(), ctx.airports(), table)
    return {"folder": table.latest(), "rows": history_df.count()}


@_register_command("rescore", "--snapshots", "--run-ts", "--airports")
def _rescore(ctx: CommandContext) -> dict:
    """Recompute a snapshot with the current airports and scoring rules."""
    return asdict(rescore(ctx.snapshots(), ctx.airports(), ctx.options.run_ts))


@_register_command("save-expiring", "--snapshots", "--history", "--keep")
def _save_expiring(ctx: CommandContext) -> dict:
    """Save non-synthetic rows found only in expiring snapshots; list snapshots safe to delete."""
    history = VersionStore(ctx.spark, ctx.options.history)
    return asdict(save_expiring_rows(ctx.snapshots(), history, ctx.options.keep))


@_register_command("migrate", "--legacy", "--snapshots")
def _migrate(ctx: CommandContext) -> dict:
    """Migrate snapshots with nanosecond timestamps and integers stored as floats to a new store."""
    return migrate_snapshots(ctx.spark, ctx.options.legacy, ctx.snapshots())


@_register_command("stream", "stream", "--source", "--out", "--airports", "--interval")
def _stream(ctx: CommandContext) -> dict:
    """Run a streaming job on data that has arrived since its last run with the same --out."""
    options = ctx.options
    job = STREAMS[options.stream](ctx.spark, options.out, options.interval)
    query = job.watch(options.source, ctx.airports())
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _store(rows: DataFrame, folder: str) -> dict:
    row_count = write_parquet(rows, folder)
    return {
        "rows": row_count,
        "preview": preview(rows.sparkSession.read.parquet(folder)),
    }


@_register_command("dashboard", "dashboard", "--out", *SERVING_OPTIONS)
def _dashboard(ctx: CommandContext) -> dict:
    """Compute a dashboard's metrics from the serving table and write them as Parquet."""
    options = ctx.options
    return _store(
        DASHBOARDS[options.dashboard](ctx.serving_table().read()), options.out
    )


@_register_command("run-log", "--runs", "--out")
def _run_log(ctx: CommandContext) -> dict:
    """Write the counts and preview for every stage of every run as Parquet."""
    return _store(RunLog(ctx.spark, ctx.options.runs).read(), ctx.options.out)


@_register_command("query", "query", "--data", "--out")
def _query(ctx: CommandContext) -> dict:
    """Write the result of a report, a model or a single stage as Parquet."""
    options = ctx.options
    return _store(QUERIES[options.query](ctx.spark, options.data), options.out)
