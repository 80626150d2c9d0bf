"""Schemas of the field-sales application's exports: file patterns, sheets and column headers."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from beatledger.functions.calendar import name_of

ID_COLUMNS = ("visit_id", "outlet_id")
# Hash of all cells in an exported row, including columns that are not part of any layout.
ROW_DIGEST = "row_digest"


@dataclass(frozen=True)
class Layout:
    """Ordered mapping from a raw table's column names to their headers in the export file."""

    table: str
    headers: Mapping[str, str]
    optional: Collection[str] = ()

    @property
    def required(self) -> dict[str, str]:
        return {
            name: header
            for name, header in self.headers.items()
            if name not in self.optional
        }


ORDER_LINES = Layout(
    "order_lines",
    {
        "visit_id": "Order No",
        "order_date": "Order Date",
        "period_name": "Period",
        "rep": "User",
        "rep_level": "User Position Level",
        "zone_name": "Zone",
        "region_name": "Region",
        "beat": "Beat",
        "outlet_id": "Outlet Erp Id",
        "outlet_type": "Outlet Type",
        "order_type": "Order Type",
        "product": "Product",
        "category": "PrimaryCategory",
        "sub_category": "SecondaryCategory",
        "division": "ProductDivision",
        "qty": "Qty ( StdUnit )",
        "net": "NetValue",
        "reason_cat": "No Sales Reason Category",
        "reason": "No Sales Reason",
    },
    optional=("beat", "order_type", "sub_category"),
)
OUTLETS = Layout(
    "outlets",
    {
        "outlet_id": "Outlet Erp Id",
        "zone_name": "Zone",
        "region_name": "Region",
        "territory": "Territory",
        "outlet_type": "Outlets Type",
        "channel": "Outlets Channel",
    },
    optional=("region_name", "territory"),
)
ROSTER = Layout(
    "roster",
    {
        "rep": "User Name",
        "designation": "Designation",
        "rep_level": "Position Level",
        "position_name": "Position",
        "region_name": "Region",
        "is_active": "is Active",
        "is_field": "is Field",
        "joined_on": "DOJ",
    },
    optional=("position_name",),
)
BEATS = Layout(
    "beats",
    {
        "beat": "Beat Name",
        "is_active": "is Active",
        "mapped_outlets": "Mapped Outlets",
    },
    optional=("beat", "mapped_outlets"),
)
PRODUCTIVITY = Layout(
    "productivity",
    {
        "rep": "User",
        "zone_name": "Zone",
        "region_name": "Region",
        "position_name": "Position of Employee",
        "user_status": "User Status",
        "tc": "TC",
        "pc": "PC",
        "present_days": "Total Present",
        "absent_days": "Absent",
        "retailing_days": "Count Retailing Days",
        "total_days": "Count Total Days",
    },
    optional=(
        "zone_name",
        "region_name",
        "position_name",
        "user_status",
        "absent_days",
        "retailing_days",
        "total_days",
    ),
)
BEAT_COVERAGE = Layout(
    "beat_coverage",
    {
        "beat": "Beats",
        "zone_name": "Zone",
        "net": "Net Sale Value",
    },
    optional=("zone_name",),
)
VISIT_LINES = Layout(
    "visit_lines",
    {
        "visit_id": "Visit Id",
        "visit_date": "Date",
        "rep": "L1Position User",
        "distributor": "Distributor",
        "beat": "Beats",
        "shop": "Shop",
        "product": "Product Name",
        "units": "Order In Unit",
        "net": "Net Value (Order)",
    },
)

# The pivot has no fixed headers: four positional key columns, followed by columns with a
# two-row header (month, then measure).
UPC_PIVOT = "upc_pivot"
PIVOT_KEYS = ("manager", "rep_code", "rep", "product")
PIVOT_MEASURE = "UPC"


def pivot_column(month: str) -> str:
    """Return the name of the raw pivot column that holds a month's unique productive calls."""
    return f"{name_of(month).lower()}_upc"


CHANNEL_SUMMARY = "channel_summary"
EXPORT_FILES = "export_files"
SUMMARY_FILES = "summary_files"


@dataclass(frozen=True)
class ExportSpec:
    """Specification of one export file type.

    ``*`` in ``pattern`` is a wildcard, and ``sheet`` defaults to the first sheet. If ``stacked``
    is set, all matching files are read; otherwise only the first by name is.
    """

    name: str
    pattern: str
    layout: Layout | None = None
    sheet: str | None = None
    stacked: bool = False
    padded_headers: bool = False


ORDERS_EXPORT = ExportSpec(
    "orders", "Secondary_Order_Dump*.xlsx", ORDER_LINES, stacked=True
)
OUTLETS_EXPORT = ExportSpec(
    "outlets", "Outlet_Dump_GeoHierarchy*.xlsx", OUTLETS, sheet="Details"
)
ROSTER_EXPORT = ExportSpec("roster", "*_Users*.csv", ROSTER)
BEATS_EXPORT = ExportSpec("beats", "*_Beats*.csv", BEATS)
PRODUCTIVITY_EXPORT = ExportSpec(
    "productivity",
    "Employee_Productivity_Report*.xlsx",
    PRODUCTIVITY,
    sheet="Employee Productivity Report",
    stacked=True,
    padded_headers=True,
)
BEAT_COVERAGE_EXPORT = ExportSpec(
    "coverage", "Beat_Visit_Coverage*.xlsx", BEAT_COVERAGE, sheet="BVCR"
)
PERFORMANCE_EXPORT = ExportSpec(
    "performance", "*ProductPerformance*.xlsx", stacked=True
)

# Order matters: a file is classified by the first pattern that matches its entire name.
REQUIRED_KINDS = (
    ORDERS_EXPORT,
    OUTLETS_EXPORT,
    ROSTER_EXPORT,
    BEATS_EXPORT,
    PRODUCTIVITY_EXPORT,
    BEAT_COVERAGE_EXPORT,
)
EXPORT_KINDS = (*REQUIRED_KINDS, PERFORMANCE_EXPORT)
RAW_TABLES = (
    *(kind.layout.table for kind in REQUIRED_KINDS),
    UPC_PIVOT,
    VISIT_LINES.table,
)

# The header that identifies each product performance export layout; the first match wins.
PERFORMANCE_MARKERS = {
    "upc": "L2Position User",
    "sku": "Visit Id",
    "summary": "Shop Channel",
}
