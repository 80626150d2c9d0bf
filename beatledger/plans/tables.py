"""The clean and derived tables of one set of exports, which the report's sections share."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatledger.functions.calendar import (
    REPORTING_MONTHS,
    months_include_year,
    validate_reporting_months,
)
from beatledger.jobs import activity, assortment, loading, products, retention
from beatledger.jobs.activity import national_net, visit_rollup
from beatledger.sources import layouts
from beatledger.sources.landed import LandedExports
from beatledger.workspace import staged

# The attributes of a visit that some section of the report reads.
_REPORT_VISIT_ATTRIBUTES = [
    name
    for name in activity.VISIT_ATTRIBUTES
    if name not in ("order_ts", "region_name")
]

# The two sets of attributes by which several sections count visits.
_VISIT_TYPE_COLUMNS = (
    "period_name",
    "zone_name",
    "outlet_type",
    "reason_cat",
    "reason",
)
_VISIT_LOCATION_COLUMNS = ("outlet_id", "zone_name")


def _table(shared: bool = False) -> Callable[[Callable], property]:
    """A table built once, by whichever thread asks first. ``shared`` ones may be written out.

    A failure is kept too, so that the sections waiting for a table do not each attempt it again.
    """

    def declare(build: Callable[["Tables"], DataFrame]) -> property:
        name = build.__name__

        def get(self: "Tables") -> DataFrame:
            outcome = Future()
            if self._built.setdefault(name, outcome) is outcome:
                try:
                    rows = build(self)
                    outcome.set_result(
                        staged(rows, name) if shared and self._reuse else rows
                    )
                except BaseException as error:
                    outcome.set_exception(error)
            return self._built[name].result()

        return property(get, doc=build.__doc__)

    return declare


class Tables:
    """Tables built on first use from ``raw`` export tables, for the given reporting months.

    By default they are lazy, so one analysis reads only the columns that it needs. With ``reuse``,
    each table that costs a shuffle and feeds several analyses is computed once into the shared
    folder. Of the clean order lines, only what the analyses of products read is copied.

    ``date_formats`` are further patterns for order and joining dates, and ``infer_dates`` also
    tries the format that fits each file best. With ``whole_rows``, a visit line is a repeat only if
    it equals another in every exported column.
    """

    def __init__(
        self,
        raw: LandedExports | Mapping[str, DataFrame],
        months: Sequence[str] = REPORTING_MONTHS,
        reuse: bool = False,
        bands: retention.Bands = retention.MONTHLY_BANDS,
        date_formats: Sequence[str] = (),
        infer_dates: bool = False,
        whole_rows: bool = False,
    ):
        self.raw = raw
        self.months = validate_reporting_months(months)
        self.bands = bands
        self.date_formats = tuple(date_formats)
        self.infer_dates = infer_dates
        self.whole_rows = whole_rows
        self._reuse = reuse
        self._built: dict[str, Future] = {}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        months: Sequence[str] = REPORTING_MONTHS,
        **options
    ) -> "Tables":
        """The tables of the exports landed in the folder ``source``."""
        return cls(LandedExports(spark, source), months, **options)

    def _file_formats(self, table: str) -> DataFrame | None:
        return (
            loading.resolve_file_formats(self.raw[table], table)
            if self.infer_dates
            else None
        )

    @_table()
    def _order_formats(self) -> DataFrame | None:
        """Voted on by the lines of all periods, so that the months asked for change no date."""
        return self._file_formats(layouts.ORDER_LINES.table)

    def _clean_lines(self, raw: DataFrame) -> DataFrame:
        dates = {"date_formats": self.date_formats, "file_formats": self._order_formats}
        return loading.normalise_periods(
            loading.load_order_lines(raw, **dates), self.months
        )

    @_table()
    def order_lines(self) -> DataFrame:
        """Clean order lines of all periods, which are written as the reporting months are."""
        return self._clean_lines(self.raw[layouts.ORDER_LINES.table])

    @_table()
    def lines(self) -> DataFrame:
        """Order lines of the reporting months. If they are landed by month, no other is opened."""
        table = layouts.ORDER_LINES.table
        any_date = self.infer_dates or bool(self.date_formats)
        if isinstance(self.raw, LandedExports):
            raw = self.raw.of_months(table, self.months, any_date)
        else:
            raw = self.raw[table]
        return self._clean_lines(raw).filter(col("period_name").isin(*self.months))

    @_table()
    def sold(self) -> DataFrame:
        """Order lines of the reporting months that name a product."""
        return products.filter_product_lines(self.lines)

    @_table(shared=True)
    def outlet_lines(self) -> DataFrame:
        """``lines`` for analyses of what outlets and zones bought."""
        return products.prune_order_lines(self.lines)

    @_table()
    def sold_to_outlets(self) -> DataFrame:
        return products.filter_product_lines(self.outlet_lines)

    @_table(shared=True)
    def sold_overall(self) -> DataFrame:
        """``sold`` for analyses that ignore outlets, zones and row order; condensed if reused."""
        if self._reuse:
            return products.filter_product_lines(
                products.preaggregate_order_lines(self.outlet_lines)
            )
        return self.sold

    @_table(shared=True)
    def all_visits(self) -> DataFrame:
        """Visits of the reporting months with every attribute."""
        return visit_rollup(self.lines)

    @_table(shared=True)
    def reported_visits(self) -> DataFrame:
        """Visits of the reporting months with the attributes that the report's sections read."""
        return visit_rollup(self.lines, _REPORT_VISIT_ATTRIBUTES)

    def visits(self, *attributes: str) -> DataFrame:
        """Visits of the reporting months with at least the given attributes."""
        if not self._reuse:
            return visit_rollup(self.lines, attributes)
        return (
            self.reported_visits
            if set(attributes) <= set(_REPORT_VISIT_ATTRIBUTES)
            else self.all_visits
        )

    @_table(shared=True)
    def visits_by_kind(self) -> DataFrame:
        return activity.preaggregate_visits(self.reported_visits, _VISIT_TYPE_COLUMNS)

    @_table(shared=True)
    def visits_by_place(self) -> DataFrame:
        return activity.preaggregate_visits(
            self.reported_visits, _VISIT_LOCATION_COLUMNS
        )

    def counted_visits(self, *attributes: str) -> DataFrame:
        """``visits`` for analyses that only count them and add them up; condensed if reused."""
        if self._reuse and set(attributes) <= set(_VISIT_TYPE_COLUMNS):
            return self.visits_by_kind
        if self._reuse and set(attributes) <= set(_VISIT_LOCATION_COLUMNS):
            return self.visits_by_place
        return self.visits(*attributes)

    @_table()
    def visiting_reps(self) -> DataFrame:
        """At least one row for every ``rep`` who made a visit."""
        return self.rep_scorecard if self._reuse else self.visits("rep")

    @_table()
    def national(self) -> DataFrame:
        """One row with ``national_net``, the value of all visits."""
        return national_net(self.visits_by_kind if self._reuse else self.lines)

    @_table(shared=True)
    def outlets(self) -> DataFrame:
        return loading.load_outlets(self.raw[layouts.OUTLETS.table])

    @_table()
    def roster(self) -> DataFrame:
        raw = self.raw[layouts.ROSTER.table]
        formats = self._file_formats(layouts.ROSTER.table)
        return loading.load_roster(
            raw, date_formats=self.date_formats, file_formats=formats
        )

    @_table()
    def beats(self) -> DataFrame:
        return loading.load_beats(self.raw[layouts.BEATS.table])

    @_table()
    def beat_coverage(self) -> DataFrame:
        return loading.load_beat_coverage(self.raw[layouts.BEAT_COVERAGE.table])

    @_table()
    def all_productivity(self) -> DataFrame:
        """Clean productivity rows of all months, and of files without a month."""
        raw = self.raw[layouts.PRODUCTIVITY.table]
        return loading.load_productivity(
            raw, with_year=months_include_year(self.months)
        )

    @_table()
    def productivity(self) -> DataFrame:
        """Productivity rows of the reporting months."""
        return self.all_productivity.filter(col("period_name").isin(*self.months))

    @property
    def has_user_status(self) -> bool:
        return "user_status" in self.raw[layouts.PRODUCTIVITY.table].columns

    @property
    def pivot_months(self) -> tuple[str, ...]:
        """The reporting months that the pivot has a column for."""
        return loading.pivot_months(self.raw[layouts.UPC_PIVOT], self.months)

    @_table(shared=True)
    def pivot(self) -> DataFrame:
        return loading.load_pivot(self.raw[layouts.UPC_PIVOT], self.pivot_months)

    @_table(shared=True)
    def sku_pivot(self) -> DataFrame:
        """``pivot`` for analyses of products; condensed if reused."""
        return (
            assortment.preaggregate_skus(self.pivot, self.pivot_months)
            if self._reuse
            else self.pivot
        )

    @_table(shared=True)
    def rep_pivot(self) -> DataFrame:
        """``pivot`` for analyses of the reporting line, as one row per rep."""
        return assortment.aggregate_pivot_by_rep(self.pivot)

    @_table()
    def upc(self) -> DataFrame:
        """The pivot in long form."""
        return loading.load_upc(self.raw[layouts.UPC_PIVOT], self.pivot_months)

    @_table(shared=True)
    def visit_lines(self) -> DataFrame:
        return loading.load_visit_lines(
            self.raw[layouts.VISIT_LINES.table], self.whole_rows
        )

    @_table()
    def repeated_visit_lines(self) -> DataFrame:
        """Clean visit lines with their repeats, which spares a shuffle where those do no harm."""
        raw = loading.conform(self.raw[layouts.VISIT_LINES.table], layouts.VISIT_LINES)
        return loading.clean_visit_lines(raw)

    @_table(shared=True)
    def shops(self) -> DataFrame:
        """Recency, frequency, value and segment of every shop."""
        return retention.outlet_rfm(self.visit_lines, self.bands)

    @_table()
    def monthly_trend(self) -> DataFrame:
        visits = self.counted_visits("period_name")
        return activity.monthly_trend(visits, self.productivity, self.months)

    @_table(shared=True)
    def rep_scorecard(self) -> DataFrame:
        visits = self.visits("rep", "zone_name", "rep_level", "outlet_id")
        return activity.rep_scorecard(visits, self.productivity)

    @_table()
    def rep_manager(self) -> DataFrame:
        return assortment.rep_manager(self.rep_pivot)

    @_table(shared=True)
    def product_sales(self) -> DataFrame:
        first_categories = products.product_categories(self.sold_to_outlets)
        return products.product_sales(self.sold_to_outlets, first_categories)

    @_table()
    def sales_cube(self) -> DataFrame:
        return products.sales_cube(self.outlet_lines)

    @_table()
    def zone_sales(self) -> DataFrame:
        if self._reuse:
            return self.sales_cube.filter(col("category").isNull())
        return products.zone_sales(self.lines)

    @_table(shared=True)
    def matrix(self) -> DataFrame:
        """The category by zone matrix."""
        return products.category_zone_matrix(self.sales_cube, self.outlets)
