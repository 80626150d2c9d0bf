"""Publish the report, and search, filter and export its tables.

The report consists of one table per section, a contents table and one JSON document. A refresh or
enrichment is committed atomically after all metrics are validated, so readers see either the
previous report or the new one, never a partial update.
"""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    contains,
    count,
    count_if,
    desc,
    exists,
    flatten,
    isnan,
    lit,
    lower,
    map_from_arrays,
)

from beatledger.errors import InvalidReportError, MissingInputError
from beatledger.functions.calendar import REPORTING_MONTHS, format_month_range
from beatledger.jobs import retention
from beatledger.jobs.activity import rep_scorecard, visit_rollup
from beatledger.jobs.assortment import with_managers
from beatledger.jobs.loading import (
    conform,
    load_visit_lines,
    read_lines,
    read_productivity,
    warn_of_files_without_month,
)
from beatledger.jobs.quality import warn_of_overlap
from beatledger.jobs.retention import MONTHLY_BANDS, Bands, outlet_rfm
from beatledger.operators.relational import (
    cast_decimals_to_double,
    attach_scalars,
    rank_all,
    build_spine,
)
from beatledger.parallel import run_concurrently
from beatledger.plans.dashboard import build_dashboard_document
from beatledger.plans.sections import (
    SectionBuilder,
    CoreFigures,
    build_sections,
    get_core_builders,
    get_optional_builders,
)
from beatledger.plans.tables import Tables
from beatledger.sinks.csv_export import export_csv, read_export
from beatledger.sinks.json_document import read_document, write_document
from beatledger.sinks.store import Transaction, Store
from beatledger.sources import layouts
from beatledger.sources.landed import read_raw
from beatledger.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

CONTENTS_TABLE = "contents"
DOCUMENT_FILE = "report.json"
DOCUMENT_VALUES_TABLE = "document_values"

SHARED_FILTER_KEYS = ("zone_name", "period_name", "manager", "seg")

WEST_FILTER = MappingProxyType({"zone_name": "West"})
CHURNED_IN_WEST_FILTER = MappingProxyType(
    {**WEST_FILTER, "seg": "Churned", "period_name": ""}
)

# Sections that the shared filters apply to, mapped to their row label column.
_ROW_LABEL_COLUMNS = {
    "rep_scorecard": "rep",
    "zone_coverage": "zone_name",
    "category_whitespace": "category",
    "monthly_trend": "period_name",
    "rep_assortment": "rep",
    "lapsed_worklist": "shop",
}


class Report:
    """Reader for the report currently published in a directory."""

    def __init__(self, spark: SparkSession, report_dir: str):
        self.store = Store(spark, report_dir)
        if CONTENTS_TABLE not in self.store:
            raise MissingInputError(f"no report has been published in {report_dir}")

    def section(self, name: str) -> DataFrame:
        return self.store.read(name)

    def sections(self) -> dict[str, DataFrame]:
        return _read_sections(self.store)

    def contents(self) -> DataFrame:
        """Return one row per section with its block, row count and ``net`` total."""
        return self.store.read(CONTENTS_TABLE).drop("finite")

    @property
    def document_path(self) -> str:
        """Directory of the JSON document. Concatenate its ``part-*`` files in order to read it."""
        return self.store.file(DOCUMENT_FILE)

    def document_text(self) -> Iterator[str]:
        """Iterate over the JSON document's text, one part at a time."""
        return read_document(self.store.spark, self.document_path)

    def document(self) -> DataFrame:
        """Return the document as one JSON value per row, with its ``path`` and ``position``."""
        return (
            self.store.read(DOCUMENT_VALUES_TABLE)
            .filter(col("json").isNotNull())
            .drop("fragment")
        )


def _read_sections(store: Store | Transaction) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in store.notes["blocks"]}


def _select_validation_metrics(name: str, df: DataFrame) -> DataFrame:
    """Select each section row's net value and a flag for NaN or infinite measures."""
    measures = [array(column) for column, dtype in df.dtypes if dtype == "double"]
    measures += [col(column) for column, dtype in df.dtypes if dtype == "array<double>"]
    has_non_finite = lit(False)
    if measures:
        values = flatten(array_compact(array(*measures)))
        has_non_finite = exists(
            values, lambda value: isnan(value) | (F.abs(value) == float("inf"))
        )
    net = col("net") if "net" in df.columns else lit(None)
    return df.select(
        lit(name).alias("section_name"),
        net.try_cast("decimal(28,4)").alias("net"),
        coalesce(has_non_finite, lit(False)).alias("broken"),
    )


def _write_contents(change: Transaction, sections: Mapping[str, DataFrame]) -> None:
    """Write the contents table for the stored sections; raise on NaN or infinite measures."""
    blocks = change.notes["blocks"]
    block_by_section = map_from_arrays(lit(list(blocks)), lit(list(blocks.values())))
    section_metrics = [
        _select_validation_metrics(name, df) for name, df in sections.items()
    ]
    contents = (
        reduce(DataFrame.unionByName, section_metrics)
        .unionByName(
            build_spine(change.spark, "section_name", sections),
            allowMissingColumns=True,
        )
        .groupBy("section_name")
        .agg(
            block_by_section[col("section_name")].alias("block_name"),
            count("broken").alias("row_count"),
            F.sum("net").cast("double").alias("net_total"),
            (count_if("broken") == 0).alias("finite"),
        )
    )
    change.replace(CONTENTS_TABLE, contents)
    invalid_sections = sorted(
        row.section_name
        for row in change.read(CONTENTS_TABLE).filter(~col("finite")).collect()
    )
    if invalid_sections:
        raise InvalidReportError(
            f"NaN or infinite measures in sections: {', '.join(invalid_sections)}"
        )


def _write_document(change: Transaction, sections: Mapping[str, DataFrame]) -> None:
    metadata = change.notes
    values = build_dashboard_document(
        sections, metadata["months"], metadata["label"], metadata["summary_present"]
    )
    change.replace(DOCUMENT_VALUES_TABLE, values)
    write_document(
        change.read(DOCUMENT_VALUES_TABLE), change.replace_file(DOCUMENT_FILE)
    )


def publish(
    change: Transaction, blocks: Mapping[str, Mapping[str, SectionBuilder]]
) -> None:
    """Add or replace the sections in ``blocks``, then rebuild the contents table and document."""

    def write_section(name: str, builder: SectionBuilder) -> None:
        change.replace(name, cast_decimals_to_double(builder()))

    builders = {
        name: builder for block in blocks.values() for name, builder in block.items()
    }
    run_concurrently(
        change.spark, (partial(write_section, *section) for section in builders.items())
    )
    block_by_section = change.notes.setdefault("blocks", {})
    block_by_section.update(
        {name: block for block, names in blocks.items() for name in names}
    )
    sections = _read_sections(change)
    writers = (_write_contents, _write_document)
    run_concurrently(
        change.spark, (partial(writer, change, sections) for writer in writers)
    )


def _get_enriched_builders(
    core_builders: Mapping[str, SectionBuilder], tables: Tables, figures: CoreFigures
) -> dict[str, dict[str, SectionBuilder]]:
    """Return the core and optional section builders, grouped by block.

    If the pivot block is present, the core rep scorecard is also enriched with manager data.
    """
    blocks = {"core": dict(core_builders), **get_optional_builders(tables, figures)}
    if "pivot" in blocks:
        blocks["core"]["rep_scorecard"] = lambda: with_managers(
            figures.rep_scorecard(), tables.rep_manager
        )
    return blocks


def _check_required_exports(spark: SparkSession, tables: Tables) -> None:
    def validate_schema(layout: layouts.Layout) -> None:
        conform(tables.raw[layout.table], layout)

    run_concurrently(
        spark,
        (partial(validate_schema, kind.layout) for kind in layouts.REQUIRED_KINDS),
    )


def refresh_report(
    spark: SparkSession,
    source: str,
    output: str,
    months: Sequence[str] = REPORTING_MONTHS,
    label: str | None = None,
    only: Collection[str] | None = None,
    **options,
) -> Report:
    """Compute the report from the exports landed in ``source``, replacing the one in ``output``.

    ``label`` is the reporting window's display name on the dashboard. ``only`` limits the report to
    the given core sections; ``enrich_report`` can add the optional ones later. ``options`` are
    passed to ``Tables``: ``bands``, ``date_formats`` such as ``dd-MMM-yyyy``, ``infer_dates`` and
    ``whole_rows``.
    """
    tables = Tables.read(spark, source, months, reuse=only is None, **options)
    _check_required_exports(spark, tables)
    core_builders = get_core_builders(tables)
    if only is None:
        blocks = _get_enriched_builders(
            core_builders, tables, CoreFigures.fresh(tables)
        )
    elif not only or not set(only) <= set(core_builders):
        raise ValueError(
            f"only must name some of the core sections {sorted(core_builders)}"
        )
    else:
        blocks = {"core": {name: core_builders[name] for name in only}}
    with Store(spark, output).change(from_scratch=True) as change:
        change.notes.update(
            months=list(tables.months),
            label=label or format_month_range(tables.months),
            summary_present=layouts.CHANNEL_SUMMARY in tables.raw,
        )
        run_concurrently(
            spark,
            [
                partial(publish, change, blocks),
                partial(warn_of_overlap, tables.order_lines),
                partial(warn_of_files_without_month, tables.all_productivity),
            ],
        )
    log.info("published %d sections in %s", len(change.notes["blocks"]), output)
    return Report(spark, output)


def run_refresh_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Publish the full report and return each section's block, row count and net total."""
    output = output or new_scratch_path(spark, "report")
    return refresh_report(spark, source, output, months).contents()


def run_report_json_document(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the full report and return the dashboard's JSON document, one value per row."""
    return refresh_report(
        spark, source, output or new_scratch_path(spark, "report")
    ).document()


def analyse(
    spark: SparkSession,
    source: str,
    section: str,
    months: Sequence[str] = REPORTING_MONTHS,
    **options,
) -> DataFrame:
    """Compute one report section for the given months from the exports landed in ``source``.

    Nothing is published. Only the tables the section needs are read, and order lines partitioned by
    month are pruned to ``months``. ``options`` are the same as for ``refresh_report``.
    """
    tables = Tables.read(spark, source, months, **options)
    return cast_decimals_to_double(build_sections(spark, tables, [section])[section])


def enrich_report(
    spark: SparkSession,
    source: str,
    report_dir: str,
    bands: Bands = MONTHLY_BANDS,
    whole_rows: bool = False,
) -> Report:
    """Add or replace the optional sections of a saved report without recomputing its core.

    Only the optional exports in ``source`` are read, and missing ones are skipped. The saved report
    does not store every product's category, so the SKU rows have no category.
    """
    report = Report(spark, report_dir)
    months = report.store.notes["months"]
    tables = Tables.read(
        spark, source, months, reuse=True, bands=bands, whole_rows=whole_rows
    )
    figures = CoreFigures(
        rep_scorecard=lambda: report.section("rep_scorecard"),
        national=lambda: report.section("headline_kpis").select(
            col("net").alias("national_net")
        ),
        product_categories=lambda: None,
    )
    blocks = _get_enriched_builders({}, tables, figures)
    has_summary = layouts.CHANNEL_SUMMARY in tables.raw
    if has_summary or any(blocks.values()):
        with report.store.change() as change:
            change.notes["summary_present"] |= has_summary
            publish(change, blocks)
    return report


def run_enrich_saved_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save a core report, add the optional sections and return the enriched rep scorecard."""
    output = output or new_scratch_path(spark, "report")
    refresh_report(spark, source, output, only=("headline_kpis", "rep_scorecard"))
    scorecard = enrich_report(spark, source, output).section("rep_scorecard")
    if "manager" not in scorecard.columns:
        scorecard = scorecard.select(
            "*",
            lit(None).cast("string").alias("manager"),
            lit(None).cast("long").alias("skus"),
        )
    return scorecard.select("rep", "zone_name", "tc", "pc", "net", "manager", "skus")


def build_filter_condition(
    search: str = "",
    search_columns: Sequence[str] = (),
    facets: Mapping[str, object] | None = None,
) -> Column:
    """Build a predicate for rows that match ``search`` in any search column and equal every facet.

    The search is a literal substring match, case-insensitive but accent-sensitive. An empty search
    and any empty or None facets are ignored.
    """
    condition = lit(not search)
    for column in search_columns if search else ():
        condition |= contains(lower(column), lower(lit(search)))
    for column, value in (facets or {}).items():
        if value not in (None, ""):
            condition &= col(column).eqNullSafe(value)
    return condition


def build_table_view(
    df: DataFrame,
    key_columns: Sequence[str],
    sort_by: str,
    descending: bool = True,
    search: str = "",
    search_columns: Sequence[str] | None = None,
    facets: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return all matching rows ranked in sort order, with the matching and total row counts.

    ``key_columns`` break ties and are the default for ``search_columns``.
    """
    condition = build_filter_condition(
        search, key_columns if search_columns is None else search_columns, facets
    )
    flagged = materialize(df.withColumn("_match", condition))
    sort_order = desc(sort_by) if descending else asc_nulls_last(sort_by)
    ranked = rank_all(
        flagged.filter(col("_match")), sort_order, *key_columns, name="_place"
    )
    renumbered = ranked.drop("_match", "rank_no").withColumnRenamed("_place", "rank_no")
    counts = flagged.agg(
        count_if("_match").alias("match_count"), count("*").alias("table_count")
    )
    return attach_scalars(renumbered, counts)


def run_table_view(
    spark: SparkSession,
    source: str,
    search: str = "a",
    facets: Mapping[str, str] = WEST_FILTER,
    sort_by: str = "net",
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Return the rep scorecard filtered by name search and facets, ranked in descending order."""
    lines = read_lines(spark, source, months)
    visits = visit_rollup(lines, ["rep", "zone_name", "rep_level", "outlet_id"])
    productivity = read_productivity(spark, source, months)
    scorecard = rep_scorecard(visits, productivity)
    view = build_table_view(scorecard, ["rep"], sort_by, search=search, facets=facets)
    output_columns = (
        "rep",
        "rank_no",
        "tc",
        "pc",
        "conv",
        "net",
        "match_count",
        "table_count",
    )
    return cast_decimals_to_double(view.select(*output_columns))


def apply_shared_filters(
    sections: Mapping[str, DataFrame], filters: Mapping[str, str | None]
) -> dict[str, DataFrame]:
    """Apply the zone, month, manager and segment filters to every section that has the column.

    ``filters`` is the complete filter state: omitted or empty keys are not filtered on, and nothing
    carries over from earlier calls.
    """
    unknown_keys = sorted(set(filters) - set(SHARED_FILTER_KEYS))
    if unknown_keys:
        raise ValueError(
            f"cannot share filters on {unknown_keys}; choose from {SHARED_FILTER_KEYS}"
        )
    return {
        name: df.filter(
            build_filter_condition(
                facets={k: v for k, v in filters.items() if k in df.columns}
            )
        )
        for name, df in sections.items()
    }


def run_shared_filters(
    spark: SparkSession,
    source: str,
    filters: Mapping[str, str | None] = CHURNED_IN_WEST_FILTER,
    months: Sequence[str] = REPORTING_MONTHS,
) -> DataFrame:
    """Apply the shared filters to six report sections and return the matching row labels."""
    sections = build_sections(
        spark, Tables.read(spark, source, months), _ROW_LABEL_COLUMNS
    )
    section_labels = (
        df.select(
            lit(name).alias("section_name"),
            col(_ROW_LABEL_COLUMNS[name]).alias("row_label"),
        )
        for name, df in apply_shared_filters(sections, filters).items()
    )
    return reduce(DataFrame.unionByName, section_labels)


def run_export_worklist_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    segment: str = "Churned",
) -> DataFrame:
    """Export one segment of the lapsed worklist as CSV in rank order, then read it back."""
    visit_lines = load_visit_lines(read_raw(spark, source, "visit_lines"))
    shops = outlet_rfm(visit_lines)
    output = output or new_scratch_path(spark, "worklist")
    worklist = cast_decimals_to_double(retention.lapsed_worklist(shops))
    segment_worklist = worklist.filter(
        build_filter_condition(facets={"seg": segment})
    ).drop("seg", "last_label")
    export_csv(segment_worklist, output, "rank_no")
    return read_export(spark, output, segment_worklist.schema)
