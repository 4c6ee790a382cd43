"""CLI for running batch jobs, streaming jobs and predefined queries from a shell or through ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hullmark.jobs.details import build_details, plan_detail_fetches, resume_details
from hullmark.jobs.fleet_database import rebuild_fleet_database
from hullmark.jobs.page_store import compact_page_store, validate_page_store
from hullmark.jobs.registry import (
    build_registry,
    export_registry,
    import_exports,
    import_large_export,
    plan_listing_fetches,
    snapshot_candidates,
)
from hullmark.jobs.tracking import merge_archive, merge_responses, store_reports
from hullmark.jobs.vessels import save_clean_vessels, upsert_vessel_master
from hullmark.operators.fleet import profile_fleet
from hullmark.operators.zones import create_us_oil_port_zones, build_zone_snapshot
from hullmark.plans import crawl, fleet, learning, live, tankers, tracking
from hullmark.plans.settings import SITE_URL
from hullmark.session import build_session, scratch_scope
from hullmark.sources.csv_files import LAYOUTS, read_listing_csv, read_vessels
from hullmark.sources.exports import read_export_folder
from hullmark.sources.pages import PAGE_KINDS
from hullmark.sources.positions import load_map_positions
from hullmark.sources.tables import read_table, read_tables, table_path
from hullmark.streaming.catalog import JOBS
from hullmark.streaming.feeds import read_feed

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (crawl, fleet, tracking, tankers, learning, live)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

Runner = Callable[[SparkSession, Namespace], DataFrame]


class Option(NamedTuple):
    """A CLI argument that can be shared across commands."""

    name: str
    settings: dict[str, Any]


def _option(name: str, description: str, **settings: Any) -> Option:
    return Option(name, {"help": description, **settings})


DATA_DIR = _option("--data-dir", "folder with the raw tables", default=".")
OUTPUT_DIR = _option("--output-dir", "folder to write to", required=True)
INPUT_PATH = _option(
    "--input", "Parquet table, CSV file or CSV folder to read instead of the raw table"
)
SAVE_TO = _option("--save-to", "save the whole result as a new Parquet table")
SHOW_ROWS = _option("--show", "rows of the result to print", type=int, default=50)
BASE_URL = _option("--base-url", "address of the vessel site", default=SITE_URL)
PAGE_START = _option("--page-start", "first listing page to use", type=int, default=1)
PAGE_MAX = _option("--page-max", "last listing page to use", type=int)
TYPE_CODES = _option(
    "type_codes",
    "vessel types; those in crawl_requests if none is given",
    type=int,
    nargs="*",
)
EXPORTED_TYPES = _option(
    "--types",
    "vessel types to replace; all that have ships by default",
    type=int,
    nargs="+",
)
LAYOUT = _option(
    "--layout",
    "stream files of any size, which must share one header of this layout",
    choices=LAYOUTS,
)
HEAD = _option("--head", "enrich only this many ships, as a trial", type=int)
SIGMA_COL = _option(
    "--sigma-col",
    "spread that limits the length",
    choices=["width_m", "length_m"],
    default="width_m",
)

_COMMANDS: dict[str, tuple[Runner, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Runner], Runner]:
    def register(handler: Runner) -> Runner:
        _COMMANDS[name] = (handler, (*options, SHOW_ROWS))
        return handler

    return register


@_register_command("list-types", DATA_DIR)
def _list_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the site's vessel types and their codes."""
    return crawl.vessel_type_catalog(spark, args.data_dir).orderBy("sort_pos")


@_register_command(
    "build-registry", DATA_DIR, OUTPUT_DIR, BASE_URL, PAGE_START, PAGE_MAX, TYPE_CODES
)
def _build_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a registry CSV per vessel type from the stored listing pages."""
    pages = read_table(spark, args.data_dir, "listing_pages")
    return build_registry(
        pages,
        _resolve_seeds(spark, args),
        args.base_url,
        args.output_dir,
        args.page_start,
        args.page_max,
    )


@_register_command(
    "export-registry",
    _option("registry", "the registry folder of build-registry"),
    OUTPUT_DIR,
    EXPORTED_TYPES,
)
def _export_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a built registry as CSV files in the listing layout."""
    registry = read_listing_csv(spark, args.registry)
    return export_registry(registry, args.types or registry, args.output_dir)


@_register_command("snapshot-candidates", DATA_DIR, INPUT_PATH, OUTPUT_DIR)
def _snapshot_candidates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the registry's large ships as an LNG and a non-LNG table."""
    return snapshot_candidates(_load_vessels(spark, args, "registry"), args.output_dir)


@_register_command("build-details", DATA_DIR, INPUT_PATH, OUTPUT_DIR, BASE_URL, HEAD)
def _build_details(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich the registry's large non-LNG ships from the stored detail pages."""
    pages = read_table(spark, args.data_dir, "detail_pages")
    return build_details(
        _load_vessels(spark, args, "registry"),
        pages,
        args.base_url,
        args.output_dir,
        args.head,
    )


@_register_command("resume-details", DATA_DIR, INPUT_PATH, OUTPUT_DIR, BASE_URL)
def _resume_details(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume incremental enrichment, processing only ships with a new or changed page or registry row."""
    pages = read_table(spark, args.data_dir, "detail_pages")
    return resume_details(
        _load_vessels(spark, args, "registry"), pages, args.base_url, args.output_dir
    )


@_register_command("rebuild-database", DATA_DIR, OUTPUT_DIR, BASE_URL, TYPE_CODES)
def _rebuild_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the fleet table from stored pages, resuming any interrupted run in the same output folder."""
    listing_pages, detail_pages = read_tables(
        spark, args.data_dir, "listing_pages", "detail_pages"
    )
    return rebuild_fleet_database(
        listing_pages,
        _resolve_seeds(spark, args),
        detail_pages,
        args.base_url,
        args.output_dir,
    )


@_register_command(
    "plan-listing-fetches", DATA_DIR, OUTPUT_DIR, BASE_URL, PAGE_START, TYPE_CODES
)
def _plan_listing_fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the crawler's fetch list of missing and invalid listing pages."""
    pages = read_table(spark, args.data_dir, "listing_pages")
    return plan_listing_fetches(
        pages,
        _resolve_seeds(spark, args),
        args.base_url,
        args.output_dir,
        args.page_start,
    )


@_register_command("plan-detail-fetches", DATA_DIR, INPUT_PATH, OUTPUT_DIR, BASE_URL)
def _plan_detail_fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the crawler's fetch list of missing and invalid detail pages."""
    pages = read_table(spark, args.data_dir, "detail_pages")
    return plan_detail_fetches(
        _load_vessels(spark, args, "registry"), pages, args.base_url, args.output_dir
    )


@_register_command("validate-pages", DATA_DIR, OUTPUT_DIR)
def _validate_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate every stored page and quarantine invalid ones with their rejection reason."""
    pages_by_kind = {
        kind: read_table(spark, args.data_dir, f"{kind}_pages") for kind in PAGE_KINDS
    }
    return validate_page_store(pages_by_kind, args.output_dir).drop("html")


@_register_command("compact-pages", DATA_DIR, OUTPUT_DIR)
def _compact_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a new page store with only the latest snapshot of each URL, excluding invalid listings."""
    tables = read_tables(spark, args.data_dir, "listing_pages", "detail_pages")
    return compact_page_store(*tables, args.output_dir).drop("html")


@_register_command(
    "import-exports", _option("folder", "folder of CSV files"), OUTPUT_DIR, LAYOUT
)
def _import_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of vessel CSV files of any layout into one typed table."""
    if args.layout:
        return import_large_export(spark, args.folder, args.layout, args.output_dir)
    return import_exports(read_export_folder(spark, args.folder), args.output_dir)


@_register_command("fleet-profile", DATA_DIR, INPUT_PATH, SAVE_TO)
def _fleet_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show size statistics of the large oil and LNG carriers."""
    return profile_fleet(_load_vessels(spark, args, "registry")).orderBy(
        "segment", "metric"
    )


@_register_command("clean-details", DATA_DIR, INPUT_PATH, OUTPUT_DIR, SIGMA_COL)
def _clean_details(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the details export and deduplicate it to one row per ship."""
    return save_clean_vessels(
        _load_vessels(spark, args, "details"), args.output_dir, args.sigma_col
    )


@_register_command("upsert-master", DATA_DIR, OUTPUT_DIR)
def _upsert_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of raw details into the vessel master table; row_seq must order rows across all batches."""
    return upsert_vessel_master(
        read_table(spark, args.data_dir, "details_raw"), args.output_dir
    )


@_register_command("merge-archive", DATA_DIR, OUTPUT_DIR)
def _merge_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the position archive into the deduplicated history, partitioned by day."""
    return merge_archive(
        read_table(spark, args.data_dir, "map_positions"), args.output_dir
    )


@_register_command("merge-responses", DATA_DIR, OUTPUT_DIR)
def _merge_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge newly polled map responses into the history, updating only the affected days."""
    return merge_responses(
        read_table(spark, args.data_dir, "map_responses"), args.output_dir
    )


@_register_command("store-reports", DATA_DIR, OUTPUT_DIR)
def _store_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the JSON ship reports as a typed table and quarantine malformed ones."""
    return store_reports(
        read_table(spark, args.data_dir, "vessel_reports"), args.output_dir
    )


@_register_command(
    "zone-snapshot",
    DATA_DIR,
    SAVE_TO,
    _option(
        "--us-ports",
        "use the built-in US oil ports instead of port_zones",
        action="store_true",
    ),
    _option("zones", "zone names; all if none is given", nargs="*"),
)
def _zone_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the ships currently inside port zones."""
    zones = (
        create_us_oil_port_zones(spark)
        if args.us_ports
        else read_table(spark, args.data_dir, "port_zones")
    )
    positions = load_map_positions(read_table(spark, args.data_dir, "map_responses"))
    return build_zone_snapshot(positions, zones, args.zones or None)


@_register_command(
    "stream",
    _option("job", "one of: %(choices)s", choices=JOBS, metavar="job"),
    _option(
        "--inbox",
        "folder with a subfolder per raw table, in which Parquet files arrive",
        required=True,
    ),
    _option(
        "--interval",
        "time between batches, such as '1 minute'; without it, drain the inbox and stop",
    ),
    _option("--max-files", "most files to take in one batch", type=int),
    DATA_DIR,
    OUTPUT_DIR,
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint in the same output folder."""
    job = JOBS[args.job]
    streams = [
        read_feed(spark, f"{args.inbox}/{table}", table, args.max_files)
        for table in job.feeds
    ]
    job.start(streams, args.data_dir, args.output_dir, args.interval).awaitTermination()
    return job.result.open(spark, args.output_dir).read()


@_register_command(
    "query",
    _option("name", "see the describe command", choices=QUERIES, metavar="name"),
    DATA_DIR,
    SAVE_TO,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    return QUERIES[args.name](spark, args.data_dir)


def _resolve_seeds(spark: SparkSession, args: Namespace) -> DataFrame | list[int]:
    return args.type_codes or read_table(spark, args.data_dir, "crawl_requests")


def _load_vessels(spark: SparkSession, args: Namespace, layout: str) -> DataFrame:
    return read_vessels(
        spark, args.input or table_path(args.data_dir, f"{layout}_raw"), layout
    )


def _describe(name: str | None) -> str:
    """List the predefined queries, or describe one by name."""
    if name:
        return inspect.getdoc(QUERIES[name])
    return "\n".join(
        f"{query_name:28}{inspect.getdoc(query).splitlines()[0]}"
        for query_name, query in QUERIES.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hullmark", description="Build and monitor a tanker database."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler, save_to=None)
        for option in options:
            command_parser.add_argument(option.name, **option.settings)
    describe_parser = subparsers.add_parser("describe", help=_describe.__doc__)
    describe_parser.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "describe":
        print(_describe(args.name))
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hullmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
        if args.save_to:
            result.write.parquet(args.save_to)
            result = spark.read.parquet(args.save_to)
        result.show(args.show, truncate=40)
