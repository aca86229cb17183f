"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from chargeatlas.history.upkeep import update_history
from chargeatlas.models.graph import MARTS, VIEWS
from chargeatlas.period import (
    AS_OF_SETTING,
    DEFAULT_PERIOD,
    REGISTRATION_YEAR_SETTING,
    Period,
)
from chargeatlas.plans import chains, ingest, publish
from chargeatlas.plans.cleansing import cleanse_stations
from chargeatlas.plans.transform import build_models
from chargeatlas.quality.layouts import audit_layouts
from chargeatlas.quality.preview import preview_load
from chargeatlas.quality.validation import validate_stations
from chargeatlas.queries import all_queries
from chargeatlas.session import start_session
from chargeatlas.sources.census import read_census_files
from chargeatlas.sources.documents import read_whole_files
from chargeatlas.sources.registrations import read_registration_files
from chargeatlas.sources.stations import read_station_download, read_station_files
from chargeatlas.sources.tables import read_table, stream_table
from chargeatlas.storage.scratch import checkpoint
from chargeatlas.storage.warehouse import RAW, Warehouse
from chargeatlas.streaming import latest, monitors, refresh, transitions

Arguments = argparse.Namespace

_STREAMS = {
    "refresh": refresh.refresh_on_arrival,
    "latest": latest.track_latest_stations,
    "transitions": transitions.track_status_transitions,
    "updates": monitors.track_daily_updates,
    "arrivals": monitors.track_feed_arrivals,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--prefix": {"default": "ev", "help": "prefix of the three database names"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--site": {"required": True, "help": "folder of the dashboard's JSON files"},
    "--as-of": {"type": date.fromisoformat, "help": "reporting day; today by default"},
    "--registration-year": {"type": int, "default": DEFAULT_PERIOD.registration_year},
    "--since": {
        "type": date.fromisoformat,
        "help": "first day to take; all by default",
    },
    "--vintage": {
        "type": int,
        "required": True,
        "help": "year that the answers are for",
    },
    "--every": {
        "help": "batch interval such as '10 minutes'; without it, catch up and end"
    },
    "--batch-gib": {
        "type": int,
        "default": 512,
        "help": "most input that one batch takes",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, show the first rows"
    },
    "--only": {
        "action": "store_true",
        "help": "read the models' inputs as they are stored",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no field spans lines, so several tasks may read one large file",
    },
    "path": {"help": "file, folder or pattern"},
    "paths": {"nargs": "+", "help": "files, folders or patterns"},
    "models": {"nargs": "*", "default": [*VIEWS, *MARTS], "help": "all by default"},
    "stream": {"choices": _STREAMS},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name shown by 'list'",
    },
}
_WAREHOUSE = ("--warehouse", "--prefix")
_PERIOD = ("--as-of", "--registration-year")
_PIPELINE_OPTIONS = (*_WAREHOUSE, "--data", "--site", *_PERIOD)


def _period(args: Arguments) -> Period:
    return Period(args.as_of or datetime.now(UTC).date(), args.registration_year)


def _warehouse(args: Arguments) -> Warehouse:
    period = _period(args) if "as_of" in args else None
    return Warehouse(start_session(), args.warehouse, args.prefix, period).create()


def setup(args: Arguments) -> None:
    """Create the warehouse layers and raw tables if they do not exist."""
    _warehouse(args)


def adopt(args: Arguments) -> None:
    """Bootstrap a warehouse from existing raw tables."""
    ingest.bootstrap_warehouse(_warehouse(args), args.data)


def first_load(args: Arguments) -> None:
    """Load every landed source, build the marts and export the dashboard."""
    chains.first_load(_warehouse(args), args.data, args.site)


def daily(args: Arguments) -> None:
    """Reload the stations if the source changed, rebuild and publish."""
    chains.daily_refresh(_warehouse(args), args.data, args.site)


def annual(args: Arguments) -> None:
    """Load the landed registrations and census responses, rebuild and publish."""
    chains.annual_refresh(_warehouse(args), args.data, args.site)


def preview(args: Arguments) -> None:
    """Preview the changes in the landed download; exit with an error if it looks truncated."""
    warehouse = _warehouse(args)
    files = read_table(warehouse.spark, args.data, "station_files")
    state_changes = checkpoint(
        preview_load(warehouse.stations.read(), read_station_files(files))
    )
    state_changes.orderBy("removed_pct", ascending=False).show()
    if not state_changes.filter("looks_truncated").isEmpty():
        raise SystemExit("The download looks cut off")


def load_stations(args: Arguments) -> None:
    """Overwrite the stations table with a CSV download."""
    warehouse = _warehouse(args)
    records = read_station_download(
        warehouse.spark, args.path, multi_line=not args.single_line
    )
    ingest.replace_stations(warehouse, records)


def load_registrations(args: Arguments) -> None:
    """Load registration CSV files; exit with an error if any is rejected."""
    warehouse = _warehouse(args)
    files = read_registration_files(warehouse.spark, args.paths)
    if not ingest.load_registrations(warehouse, files).isEmpty():
        raise SystemExit("Some files were rejected")


def load_census(args: Arguments) -> None:
    """Load saved census responses for one vintage; exit with an error if any is rejected."""
    warehouse = _warehouse(args)
    payloads = read_census_files(warehouse.spark, args.paths, args.vintage)
    if not ingest.load_population(warehouse, payloads).isEmpty():
        raise SystemExit("Some answers were rejected")


def load_geography(args: Arguments) -> None:
    """Overwrite the geography dimension with a CSV file."""
    ingest.load_geography(_warehouse(args), args.path)


def build(args: Arguments) -> None:
    """Publish the staging views, rebuild the marts and test them."""
    build_models(_warehouse(args), args.models, rebuild_inputs=not args.only).show(
        truncate=False
    )


def export(args: Arguments) -> None:
    """Publish the dashboard files whose data has changed."""
    publish.publish_changes(_warehouse(args), args.site).show(truncate=False)


def validate(args: Arguments) -> None:
    """Quarantine the raw station rows that fail validation."""
    warehouse = _warehouse(args)
    quarantine = warehouse.table(RAW, "quarantined_stations")
    validate_stations(
        warehouse.stations.read(), warehouse.geography.read(), quarantine
    ).show()


def cleanse(args: Arguments) -> None:
    """Correct coordinates, states and city spellings, then build marts from the cleansed data."""
    cleanse_stations(_warehouse(args))


def audit(args: Arguments) -> None:
    """Show standalone station files whose headers or records do not match the expected schema."""
    files = audit_layouts(read_whole_files(start_session(), args.path), "file_path")
    has_schema_drift = (
        "short_records > 0 OR missing_headers != '' OR ignored_headers != ''"
    )
    files.filter(has_schema_drift).orderBy("file_path").show(truncate=False)


def history(args: Arguments) -> None:
    """Archive the feed's snapshots and update the history tables."""
    warehouse = _warehouse(args)
    feed = read_table(warehouse.spark, args.data, "station_feed")
    if args.since:
        feed = feed.filter(
            feed.snapshot_at >= datetime.combine(args.since, time(), UTC)
        )
    update_history(warehouse, feed)


def superseded(args: Arguments) -> None:
    """List the directories of superseded table versions, which a retention policy may remove."""
    for version_dir in _warehouse(args).superseded():
        print(version_dir)


def stream(args: Arguments) -> None:
    """Run a streaming job on the station feed."""
    warehouse = _warehouse(args)
    feed = stream_table(
        warehouse.spark,
        args.data,
        "station_feed",
        maxBytesPerTrigger=args.batch_gib << 30,
    )
    _STREAMS[args.stream](feed, warehouse, args.every).awaitTermination()


def query(args: Arguments) -> None:
    """Run a predefined query on a data directory."""
    # Use an in-memory catalog so temporary databases are not left behind in a shared metastore.
    spark = start_session(
        settings={"spark.sql.catalogImplementation": "in-memory"}
    ).newSession()
    period = _period(args)
    spark.conf.set(AS_OF_SETTING, period.as_of.isoformat())
    spark.conf.set(REGISTRATION_YEAR_SETTING, period.registration_year)
    result = all_queries()[args.query](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def list_queries(_: Arguments) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")


_COMMANDS = {
    "setup": (setup, _WAREHOUSE),
    "adopt": (adopt, (*_WAREHOUSE, "--data")),
    "first-load": (first_load, _PIPELINE_OPTIONS),
    "daily": (daily, _PIPELINE_OPTIONS),
    "annual": (annual, _PIPELINE_OPTIONS),
    "preview": (preview, (*_WAREHOUSE, "--data")),
    "load-stations": (load_stations, (*_WAREHOUSE, "--single-line", "path")),
    "load-registrations": (load_registrations, (*_WAREHOUSE, "paths")),
    "load-census": (load_census, (*_WAREHOUSE, "--vintage", "paths")),
    "load-geography": (load_geography, (*_WAREHOUSE, "path")),
    "build": (build, (*_WAREHOUSE, *_PERIOD, "--only", "models")),
    "export": (export, (*_WAREHOUSE, "--site")),
    "validate": (validate, _WAREHOUSE),
    "cleanse": (cleanse, (*_WAREHOUSE, *_PERIOD)),
    "audit": (audit, ("path",)),
    "history": (history, (*_WAREHOUSE, "--data", "--since")),
    "superseded": (superseded, _WAREHOUSE),
    "stream": (
        stream,
        ("stream", *_WAREHOUSE, "--data", *_PERIOD, "--every", "--batch-gib"),
    ),
    "query": (query, ("query", "--data", "--output", *_PERIOD)),
    "list": (list_queries, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chargeatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargeatlas").setLevel(logging.INFO)
    args.run(args)
