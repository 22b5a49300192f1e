"""The command line: ``python -m slotcast <command>``, or this package under ``spark-submit``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slotcast.catalog import discover_queries
from slotcast.jobs.daily import OnInvalid, PolicyTarget, run_daily
from slotcast.jobs.devices import export_bulk_files, export_devices
from slotcast.jobs.landing import DEVICE_RANGES, extract_devices, land_snapshot
from slotcast.jobs.search import SearchTarget, get_current_loads, load_and_swap_aliases
from slotcast.jobs.shared_store import SharedPolicyStore
from slotcast.plans.documents import compare_versions
from slotcast.run import DAY_FORMAT, Run
from slotcast.sinks.database import Database
from slotcast.sinks.handover import BulkHandover
from slotcast.sinks.search import SearchCluster
from slotcast.sinks.versions import VersionStore
from slotcast.sources import JdbcSource, Tables, open_tables
from slotcast.streaming.devices import StreamingAudiences, StreamingProfiles
from slotcast.streaming.edits import EditCounts
from slotcast.streaming.feeds import run_available_now, read_table_stream
from slotcast.streaming.history import StreamingSegmentHistory
from slotcast.streaming.policy import StreamingPolicy

log = logging.getLogger(__name__)

STREAMS = ("profiles", "audiences", "policy", "segment-history", "edits")

# Options that several commands share.
OPTIONS = {
    "--source": {
        "required": True,
        "help": "a Parquet folder, or a JSON file of database settings",
    },
    "--target": {
        "required": True,
        "help": "the folder that the job keeps its results in",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time; default: now",
    },
    "--day-offset": {
        "type": int,
        "default": 1,
        "help": "1 builds tomorrow, 0 rebuilds today",
    },
    "--stb-ver": {
        "default": Run.stb_ver,
        "help": "the device software version to stamp",
    },
    "--on-invalid": {
        "choices": [mode.value for mode in OnInvalid],
        "default": OnInvalid.FAIL,
    },
    "--search": {
        "help": "a JSON file of cluster settings, or a folder to hand bulk files to"
    },
    "--promote": {"action": BooleanOptionalAction, "default": True},
    "--clock": {
        "type": time.fromisoformat,
        "default": time(12),
        "help": "the daily build's time",
    },
    "--output": {
        "help": "a new folder for the whole result; without it the first rows are shown"
    },
}


def _load_settings(file: str) -> dict:
    return json.loads(Path(file).read_text(encoding="utf-8"))


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.source.endswith(".json"):
        return JdbcSource(spark, **_load_settings(args.source))
    return open_tables(spark, args.source)


def _get_search_target(spark: SparkSession, args: Namespace) -> SearchTarget | None:
    if args.search and args.search.endswith(".json"):
        return SearchCluster(**_load_settings(args.search))
    return args.search and BulkHandover(spark, args.search)


def _run(args: Namespace) -> Run:
    chosen = {
        name: getattr(args, name) for name in ("day_offset", "stb_ver") if name in args
    }
    run = Run(args.run_time or datetime.now().replace(microsecond=0), **chosen)
    log.info("to repeat this run, pass --run-time %s", run.time.isoformat())
    return run


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def daily(spark: SparkSession, args: Namespace) -> dict:
    """Build, validate, publish and deliver a day's policy; for tomorrow's, then write history."""
    run = _run(args)
    target = PolicyTarget(spark, args.target)
    search = _get_search_target(spark, args)
    database = args.database and Database(spark, **_load_settings(args.database))
    counts = run_daily(
        _tables(spark, args), target, run, args.on_invalid, search, database
    )
    return {"version": run.version, **counts.metrics()}


def rollback(spark: SparkSession, args: Namespace) -> dict:
    """Point the readers of a daily target back at an earlier complete policy version."""
    PolicyTarget(spark, args.target).roll_back(
        args.version, _get_search_target(spark, args)
    )
    return {"current": args.version}


def audit(spark: SparkSession, args: Namespace) -> None:
    """Hold every stored policy version against its day's history, slot by slot."""
    _write_or_show(PolicyTarget(spark, args.target).audit(), args)


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the rows and slots that a daily target holds per dataset and day."""
    _write_or_show(PolicyTarget(spark, args.target).inventory(), args)


def replace_day(spark: SparkSession, args: Namespace) -> dict:
    """Replace one day and software version in a shared document store."""
    store = SharedPolicyStore(spark, args.target)
    return asdict(store.replace_day(_tables(spark, args), _run(args), args.on_invalid))


def backfill(spark: SparkSession, args: Namespace) -> list[str]:
    """Snapshot the days that are missing from the history of a daily target."""
    history = PolicyTarget(spark, args.target).history
    return history.backfill(
        _tables(spark, args), args.first, args.last, f"{args.clock:%H%M%S}"
    )


def withdraw_day(spark: SparkSession, args: Namespace) -> dict:
    """Take a day out of the history of a daily target, and list the folders now unused."""
    history = PolicyTarget(spark, args.target).history
    history.delete_day(args.day.strftime(DAY_FORMAT))
    return {"unreferenced": history.store.unreferenced()}


def mirror_day(spark: SparkSession, args: Namespace) -> dict:
    """Copy a day of a daily target's history into a database, in place of what it holds for it."""
    database = Database(spark, **_load_settings(args.database))
    history = PolicyTarget(spark, args.target).history
    replaced = history.mirror_day(args.day.strftime(DAY_FORMAT), database)
    return {table: asdict(rows) for table, rows in replaced.items()}


def devices(spark: SparkSession, args: Namespace) -> dict | None:
    """Export one document per device as a new version."""
    target = VersionStore(spark, args.target)
    version = export_devices(_tables(spark, args), target, _run(args), args.promote)
    return version and asdict(version)


def bulk_files(spark: SparkSession, args: Namespace) -> None:
    """Write the device profiles as bulk-load files for a search index."""
    export_bulk_files(spark, _tables(spark, args), args.target, _run(args))


def versions(spark: SparkSession, args: Namespace) -> dict:
    """List the versions of a store, after pointing readers at another one if asked to."""
    store = VersionStore(spark, args.store)
    if args.switch_to:
        store.promote(args.switch_to)
    if args.view:
        store.update_view(args.view)
    current = store.current()
    sizes = {name: version.documents for name, version in store.versions().items()}
    return {"current": current and current.name, "documents": sizes}


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the slots whose documents differ between two stored policy versions."""
    policy = PolicyTarget(spark, args.target).policy
    _write_or_show(
        compare_versions(policy.read(args.before), policy.read(args.after)), args
    )


def search_load(spark: SparkSession, args: Namespace) -> dict:
    """Load the current policy and device versions into a search cluster and switch its aliases."""
    stores = [
        root and VersionStore(spark, root) for root in (args.policy, args.devices)
    ]
    return load_and_swap_aliases(
        SearchCluster(**_load_settings(args.cluster)), get_current_loads(*stores)
    )


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy all source tables to Parquet, for other commands to use as their source."""
    land_snapshot(spark, _tables(spark, args), args.target)


def extract(spark: SparkSession, args: Namespace) -> dict:
    """Copy the device reports to Parquet in disjoint key ranges."""
    return {
        "rows": extract_devices(
            spark, _tables(spark, args), args.target, args.ranges
        ).count()
    }


def stream(spark: SparkSession, args: Namespace) -> None:
    """Follow the files that arrive in <inbox>/<table>."""

    def feed(table: str) -> DataFrame:
        return read_table_stream(
            spark, table, f"{args.inbox}/{table}", args.files_per_batch
        )

    match args.name:
        case "profiles":
            writer = StreamingProfiles(spark, args.target).follow(feed("stb_info"))
        case "audiences":
            writer = StreamingAudiences(spark, args.target).follow(feed("stb_info"))
        case "edits":
            writer = EditCounts(spark, args.target).follow(
                feed("slot"), f"{args.clock:%H%M%S}"
            )
        case "segment-history" if args.run_time:
            history = StreamingSegmentHistory(spark, args.target)
            writer = history.follow(feed("slot"), feed("slot_seg"), _run(args))
        case "policy" if args.run_time and args.source:
            policy = StreamingPolicy(spark, args.target)
            writer = policy.follow(feed("slot"), _tables(spark, args), _run(args))
        case _:
            # These two serve one day, which must not change when they are resumed.
            raise SystemExit(
                "this stream needs --run-time, and the policy stream also --source"
            )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report, model or preview."""
    query = discover_queries()[args.name]
    offered = {"run": _run(args), "clock": f"{args.clock:%H%M%S}"}
    taken = {
        name: offered[name]
        for name in inspect.signature(query).parameters
        if name in offered
    }
    _write_or_show(query(spark, _tables(spark, args), **taken), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slotcast")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *shared: str) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for option in shared:
            sub.add_argument(option, **OPTIONS[option])
        return sub

    run = ("--run-time", "--day-offset", "--stb-ver")
    sub = command(daily, "--source", "--target", *run, "--on-invalid", "--search")
    sub.add_argument(
        "--database", help="a JSON file of database settings to mirror history to"
    )

    command(rollback, "--target", "--search").add_argument("version")
    command(audit, "--target", "--output")
    command(status, "--target", "--output")
    command(replace_day, "--source", "--target", *run, "--on-invalid")
    command(devices, "--source", "--target", "--run-time", "--promote")
    command(bulk_files, "--source", "--target", "--run-time")
    command(snapshot, "--source", "--target")

    sub = command(extract, "--source", "--target")
    sub.add_argument("--ranges", type=int, default=DEVICE_RANGES)

    sub = command(backfill, "--source", "--target", "--clock")
    sub.add_argument("first", type=date.fromisoformat)
    sub.add_argument("last", type=date.fromisoformat)

    sub = command(withdraw_day, "--target")
    sub.add_argument("day", type=date.fromisoformat)

    sub = command(mirror_day, "--target")
    sub.add_argument("day", type=date.fromisoformat)
    sub.add_argument(
        "--database", required=True, help="a JSON file of database settings"
    )

    sub = command(versions)
    sub.add_argument("store", help="a device target, or <daily target>/policy")
    sub.add_argument(
        "--switch-to", metavar="VERSION", help="promote it, or roll back to it"
    )
    sub.add_argument("--view", help="a catalog view to point at the current version")

    sub = command(diff, "--target", "--output")
    sub.add_argument("before")
    sub.add_argument("after")

    sub = command(search_load)
    sub.add_argument("--cluster", required=True, help="a JSON file of cluster settings")
    sub.add_argument("--policy", help="<daily target>/policy")
    sub.add_argument("--devices", help="a device target")

    sub = command(stream, "--target", *run, "--clock")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument("--inbox", required=True)
    sub.add_argument("--source", help="the static tables of the policy stream")
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = command(report, "--source", *run, "--clock", "--output")
    sub.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its outcome as JSON. A failure ends with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    outcome = args.action(SparkSession.builder.appName("slotcast").getOrCreate(), args)
    if outcome is not None:
        print(json.dumps(outcome))
