"""Shared CLI options and accessors for the tables and stores they refer to."""

import argparse
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gustline.cli.names import DASHBOARDS, QUERIES, STREAMS
from gustline.plans.archive import get_current_files, read_archive
from gustline.plans.curate import DEFAULT_TARGET_ROWS
from gustline.plans.retention import DEFAULT_RETAINED_RUNS
from gustline.reports.snapshots import RELEASE_LIMITS
from gustline.sources.database import DatabaseTable
from gustline.sources.landing import RAW_PREFIX, LandingZone
from gustline.sources.serving import (
    SERVING_TABLE,
    CatalogTable,
    DailyServingTable,
    ServingTable,
)
from gustline.sources.snapshots import SnapshotStore
from gustline.sources.tables import default_airports, read_parquet


def row_target(text: str) -> int | None:
    """Parse a target row count, returning None for 'all'."""
    return None if text == "all" else int(text)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def _required_path_option(description: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": description}


_OPTIONS = {
    "--airports": {
        "metavar": "PATH",
        "help": "Parquet table of airports (default: built-in ones)",
    },
    "--archive": _required_path_option("archive of raw files"),
    "--by-day": {"action": "store_true", "help": "the serving folder is stored by day"},
    "--call-log": _required_path_option(
        "folder for the log of calls and their outcomes"
    ),
    "--connections": {
        "type": int,
        "default": 4,
        "help": "connections at a time (%(default)s)",
    },
    "--data": _required_path_option(
        "data folder with the input tables as NAME.parquet"
    ),
    "--due-after": {
        "metavar": "PATH",
        "help": "earlier responses; call only the airports now due",
    },
    "--earlier-archive": {
        "metavar": "PATH",
        "help": "archive of --raw, to spare listing it",
    },
    "--from-archive": {
        "action": "store_true",
        "help": "--raw names an archive of raw files",
    },
    "--history": _required_path_option(
        "folder for the real rows that no kept snapshot holds"
    ),
    "--hours": _required_path_option("Parquet table of forecast hours"),
    "--interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    "--inventory": {
        "metavar": "PATH",
        "help": "Parquet table of paths, to spare listing --raw",
    },
    "--jdbc-property": {
        "action": "append",
        "default": [],
        "type": key_and_value,
        "metavar": "KEY=VALUE",
        "help": "user, password and the like; may be repeated",
    },
    "--keep": {
        "type": int,
        "default": DEFAULT_RETAINED_RUNS,
        "help": "runs to keep (%(default)s)",
    },
    "--legacy": _required_path_option(
        "folder of snapshots that were written through pandas"
    ),
    "--out": _required_path_option("folder for the result"),
    "--quarantine": _required_path_option("new folder for what is faulty"),
    "--raw": _required_path_option(
        f"landing zone, with the raw files below {RAW_PREFIX}"
    ),
    "--responses": _required_path_option(
        "Parquet table of responses of the weather service"
    ),
    "--run-dir": _required_path_option(
        "folder for the progress of this run; give it again to resume"
    ),
    "--run-ts": {
        "metavar": "YYYYMMDD_HHMMSS",
        "help": "a snapshot (default: the newest)",
    },
    "--runs": _required_path_option(
        "folder that holds the --run-dir of each run as run_no=NUMBER"
    ),
    "--serving": _required_path_option(
        "folder of the serving table, or the JDBC URL of its database"
    ),
    "--snapshots": _required_path_option("folder of curated snapshots"),
    "--source": _required_path_option(
        "folder to watch: a landing zone, or Parquet files of hours or responses"
    ),
    "--table": {
        "default": SERVING_TABLE,
        "help": "name of the serving table (%(default)s)",
    },
    "--target": {
        "type": row_target,
        "default": DEFAULT_TARGET_ROWS,
        "help": "rows in the snapshot (%(default)s), or 'all' for just the real hours",
    },
    "--url-template": {
        "required": True,
        "help": "URL of the service, with {lat} and {lon}",
    },
    "--vet": {
        "action": "store_const",
        "const": RELEASE_LIMITS,
        "dest": "limits",
        "help": "refuse a snapshot that breaks the rules or lacks much of what is served now",
    },
    "dashboard": {
        "choices": DASHBOARDS,
        "metavar": "DASHBOARD",
        "help": "one of: %(choices)s",
    },
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS, "metavar": "STREAM", "help": "one of: %(choices)s"},
}

RAW_FILE_OPTIONS = ("--raw", "--from-archive", "--inventory")
SERVING_OPTIONS = (
    "--serving",
    "--table",
    "--by-day",
    "--jdbc-property",
    "--connections",
)


def add_options(parser: argparse.ArgumentParser, names: Iterable[str]) -> None:
    """Add the named options to ``parser``."""
    for name in names:
        parser.add_argument(name, **_OPTIONS[name])


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed options for one command."""

    spark: SparkSession
    options: argparse.Namespace

    def airports(self) -> DataFrame:
        """Read the ``--airports`` table, defaulting to the built-in airports."""
        if self.options.airports is None:
            return default_airports(self.spark)
        return read_parquet(self.spark, self.options.airports, "airports")

    def responses(self) -> DataFrame:
        """Read the API responses from ``--responses``."""
        return read_parquet(self.spark, self.options.responses, "api_responses")

    def hours(self) -> DataFrame:
        """Read the hourly forecasts from ``--hours``."""
        return read_parquet(self.spark, self.options.hours, "weather_hours")

    def zone(self) -> LandingZone:
        """Return the landing zone at ``--raw``."""
        return LandingZone(self.spark, self.options.raw)

    def raw_paths(self) -> DataFrame:
        """Return the ``path`` of each landing zone file, using the inventory if provided."""
        if self.options.inventory is None:
            return self.zone().read().select("path")
        return self.spark.read.parquet(self.options.inventory).select("path").distinct()

    def raw_files(self) -> DataFrame:
        """Read the ``path`` and ``content`` of the files selected by ``RAW_FILE_OPTIONS``."""
        if self.options.from_archive:
            return get_current_files(read_archive(self.spark, self.options.raw))
        if self.options.inventory is None:
            return self.zone().read()
        return self.zone().open(self.raw_paths())

    def earlier_files(self) -> DataFrame | None:
        """Return previously landed files from the archive or inventory; None if neither is set."""
        if self.options.earlier_archive is not None:
            return get_current_files(
                read_archive(self.spark, self.options.earlier_archive)
            )
        return None if self.options.inventory is None else self.raw_paths()

    def snapshots(self) -> SnapshotStore:
        """Return the snapshot store at ``--snapshots``."""
        return SnapshotStore(self.spark, self.options.snapshots)

    def serving_table(self) -> ServingTable:
        """Return the table configured by ``SERVING_OPTIONS``, creating it if it does not exist."""
        location = self.options.serving
        name = self.options.table
        if location.startswith("jdbc:"):
            properties = dict(self.options.jdbc_property)
            table = DatabaseTable(
                self.spark, location, name, properties, self.options.connections
            )
        elif self.options.by_day:
            table = DailyServingTable(self.spark, location, name)
        else:
            table = CatalogTable(self.spark, location, name)
        table.create()
        return table
