"""Command-line interface, run as ``python -m beatledger`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from beatledger.errors import BeatLedgerError
from beatledger.functions.calendar import (
    MONTHS,
    REPORTING_MONTHS,
    validate_reporting_months,
)
from beatledger.jobs import dates, exports, inventory, repeats, reporting, updates
from beatledger.jobs.reporting import build_filter_condition
from beatledger.jobs.retention import Bands
from beatledger.jobs.streams import (
    read_stream,
    stream_daily_sales,
    stream_export_intake,
    stream_shop_recency,
    stream_visit_conversion,
)
from beatledger.plans.tables import Tables
from beatledger.session import build_session
from beatledger.sinks.csv_export import export_csv
from beatledger.sinks.store import Store, save_table
from beatledger.sources import drops, layouts, manifest
from beatledger.workspace import new_scratch_path

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "export-intake": (layouts.EXPORT_FILES, stream_export_intake),
    "visit-conversion": (layouts.ORDER_LINES.table, stream_visit_conversion),
    "daily-sales": (layouts.ORDER_LINES.table, stream_daily_sales),
    "shop-recency": (layouts.VISIT_LINES.table, stream_shop_recency),
}


def _scan_source_files(spark: SparkSession, given: Arguments) -> DataFrame:
    if given.walk:
        return manifest.fetch_files(manifest.walk(spark, given.source))
    return drops.scan_files(spark, given.source, recursive=True)


def _run_inventory(spark: SparkSession, given: Arguments) -> str:
    """List every file under the source and whether it is read, empty or a duplicate."""
    inventory.write_inventory(
        _scan_source_files(spark, given), given.output, given.master
    )
    return "\n".join(Store(spark, given.output).locations(inventory.INVENTORY_TABLE))


def _run_land(spark: SparkSession, given: Arguments) -> str:
    """Convert a folder of exported workbooks and CSV files to Parquet tables."""
    exports.land_drop_folder(
        spark, given.source, given.output, missing=given.missing, preferred=given.master
    )
    return given.output


def _run_land_all(spark: SparkSession, given: Arguments) -> str:
    """Land all valid drop folders under the source together, replacing previously landed data."""
    files_df = _scan_source_files(spark, given)
    exports.land_drop_folders(files_df, given.output, MONTHS, given.master)
    return given.output


def _resolve_landed_source(
    spark: SparkSession, given: Arguments, optional_only: bool
) -> str:
    if not given.from_files:
        return given.source
    landed_path = new_scratch_path(spark, "landed")
    exports.land_drop_folder(
        spark, given.source, landed_path, optional_only, given.missing, given.master
    )
    return landed_path


def _table_options(given: Arguments) -> dict:
    """Return the CLI options for months, recency bands, date parsing and deduplication."""
    return {
        "months": given.months,
        "bands": Bands(*given.bands),
        "date_formats": given.date_format,
        "infer_dates": given.infer_dates,
        "whole_rows": given.whole_rows,
    }


def _report_options(given: Arguments) -> dict:
    return {**_table_options(given), "label": given.label}


def _run_analyse(spark: SparkSession, given: Arguments) -> str:
    """Compute one report section for the given months and save it as a table of the same name."""
    section_df = reporting.analyse(
        spark, given.source, given.section, **_table_options(given)
    )
    save_table(section_df, given.section, given.output)
    return "\n".join(Store(spark, given.output).locations(given.section))


def _run_dates(spark: SparkSession, given: Arguments) -> str:
    """Infer the date format of each landed file and store every row's parsed timestamp."""
    store = dates.infer_date_formats(spark, given.source, given.output)
    return "\n".join(store.locations(dates.FORMATS_TABLE))


def _run_repeats(spark: SparkSession, given: Arguments) -> str:
    """List each drop folder's duplicate order and visit lines, comparing all exported columns."""
    files_df = _scan_source_files(spark, given)
    store = repeats.find_duplicate_export_rows(files_df, given.output)
    return "\n".join(store.locations(repeats.DUPLICATES_TABLE))


def _run_refresh(spark: SparkSession, given: Arguments) -> str:
    """Compute and publish the full report, replacing the previous version."""
    source = _resolve_landed_source(spark, given, optional_only=False)
    report = reporting.refresh_report(
        spark, source, given.output, **_report_options(given)
    )
    return report.document_path


def _run_refresh_all(spark: SparkSession, given: Arguments) -> str:
    """Land all valid drop folders under the source and publish one combined report."""
    files_df = _scan_source_files(spark, given)
    report, _ = exports.refresh_from_files(
        files_df, given.output, preferred=given.master, **_report_options(given)
    )
    return report.document_path


def _run_enrich(spark: SparkSession, given: Arguments) -> str:
    """Merge the optional sections into a published report."""
    source = _resolve_landed_source(spark, given, optional_only=True)
    options = {"bands": Bands(*given.bands), "whole_rows": given.whole_rows}
    return reporting.enrich_report(spark, source, given.output, **options).document_path


def _run_refresh_folders(spark: SparkSession, given: Arguments) -> str:
    """Publish KPIs for each drop folder under the source."""
    files_df = _scan_source_files(spark, given)
    store = exports.refresh_drop_folders(files_df, given.output, given.months)
    return store.file(exports.KPIS_FILE)


def _run_export(spark: SparkSession, given: Arguments) -> str:
    """Write the matching rows of a published section as CSV."""
    df = reporting.Report(spark, given.source).section(given.section)
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    filtered_df = df.filter(
        build_filter_condition(given.search, string_cols, dict(given.where))
    )
    sort_col = given.sort_by or (
        "rank_no" if "rank_no" in df.columns else df.columns[0]
    )
    return export_csv(
        filtered_df,
        given.output,
        desc(sort_col) if given.descending else sort_col,
        *string_cols,
    )


def _run_merge(spark: SparkSession, given: Arguments) -> str:
    """Upsert unprocessed order exports into the stored order lines table."""
    store = Store(spark, given.output)
    updates.merge_order_exports(store, Tables.read(spark, given.source).order_lines)
    return "\n".join(store.locations(updates.LINES))


def _run_update(spark: SparkSession, given: Arguments) -> str:
    """Apply new order exports to the stored monthly rep metrics."""
    store = Store(spark, given.output)
    order_lines_df = Tables.read(spark, given.source).order_lines
    updates.apply_order_exports(store, order_lines_df, given.months)
    return "\n".join(store.locations(updates.METRICS_TABLE))


def _run_stream(spark: SparkSession, given: Arguments) -> str:
    """Incrementally update a stored table as Parquet files are added to a landed table."""
    table, job = _STREAM_JOBS[given.job]
    stream_df = read_stream(
        spark, given.source, table, given.files_per_batch, given.text_ids
    )
    options = {"months": given.months} if job is stream_visit_conversion else {}
    job(stream_df, given.output, given.every, **options)
    return given.output


def _run_status(spark: SparkSession, given: Arguments) -> str:
    """List the current result paths in an output folder and superseded paths that can expire."""
    store = Store(spark, given.output)
    locations = {**store.current(), "(superseded)": store.superseded()}
    return "\n".join(
        f"{name}\t{path}" for name, paths in locations.items() for path in paths
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beatledger", description="Field-sales analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if handler is not _run_status:
            subparser.add_argument("source", help="folder to read")
        subparser.add_argument("output", help="folder of the results")
        subparser.set_defaults(run=handler)
        return subparser

    land = add_command("land", _run_land)
    land_all = add_command("land-all", _run_land_all)
    analyse = add_command("analyse", _run_analyse)
    refresh = add_command("refresh", _run_refresh)
    refresh_all = add_command("refresh-all", _run_refresh_all)
    enrich = add_command("enrich", _run_enrich)
    refresh_folders = add_command("refresh-folders", _run_refresh_folders)
    export = add_command("export", _run_export)
    add_command("dates", _run_dates)
    repeats_parser = add_command("repeats", _run_repeats)
    inventory_parser = add_command("inventory", _run_inventory)
    add_command("merge", _run_merge)
    update = add_command("update", _run_update)
    stream = add_command("stream", _run_stream)
    add_command("status", _run_status)

    for subparser in (analyse, refresh, refresh_all, refresh_folders, update, stream):
        subparser.add_argument(
            "--months",
            nargs="+",
            default=REPORTING_MONTHS,
            help="all English names or all yyyy-MM",
        )
    for subparser in (refresh, refresh_all):
        subparser.add_argument(
            "--label", help="the name of the reporting window on the dashboard"
        )
    for subparser in (analyse, refresh, refresh_all):
        subparser.add_argument(
            "--infer-dates",
            action="store_true",
            help="also read dates in each file's own format",
        )
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further pattern of order and joining dates, such as dd-MMM-yyyy",
        )
    for subparser in (
        land_all,
        refresh_all,
        refresh_folders,
        repeats_parser,
        inventory_parser,
    ):
        subparser.add_argument(
            "--walk",
            action="store_true",
            help="keep the list of files off the Spark driver",
        )
    for subparser in (land, land_all, refresh, refresh_all, inventory_parser):
        subparser.add_argument(
            "--master",
            action="append",
            default=[],
            help="the version of a master file to read in place of the first by name",
        )
    enrich.set_defaults(master=[])
    for subparser in (refresh, enrich):
        subparser.add_argument(
            "--from-files", action="store_true", help="the source holds raw exports"
        )
    for subparser in (analyse, refresh, refresh_all, enrich):
        subparser.add_argument(
            "--whole-rows",
            action="store_true",
            help="drop a visit line only if it repeats another in every exported column",
        )
        subparser.add_argument(
            "--bands",
            nargs=2,
            type=int,
            default=[],
            metavar=("ACTIVE", "RISK"),
            help="days without an order up to which a shop is active, and at risk",
        )
    for subparser in (land, refresh, enrich):
        subparser.add_argument(
            "--missing", nargs="+", default=[], help="cell texts that mean no value"
        )
    for subparser in (analyse, export):
        subparser.add_argument("--section", required=True)
    export.add_argument("--search", default="", help="text to find in any text column")
    export.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    export.add_argument("--sort-by", metavar="COLUMN")
    export.add_argument("--descending", action="store_true")
    stream.add_argument("--job", required=True, choices=_STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--text-ids", action="store_true", help="ids are text, as land writes them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output location."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        validate_reporting_months(getattr(args, "months", REPORTING_MONTHS))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("beatledger").setLevel(logging.INFO)
    try:
        print(args.run(SparkSession.getActiveSession() or build_session(), args))
    except BeatLedgerError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
