"""Builders for landed export tables used in tests. All names and values are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from beatledger.functions.calendar import REPORTING_MONTHS
from beatledger.plans.tables import Tables
from beatledger.sources import layouts

COLUMNS = {
    **{kind.layout.table: list(kind.layout.headers) for kind in layouts.REQUIRED_KINDS},
    "visit_lines": list(layouts.VISIT_LINES.headers),
    "upc_pivot": [*layouts.PIVOT_KEYS, *map(layouts.pivot_column, REPORTING_MONTHS)],
}

APRIL_FILE = "Employee_Productivity_Report_01-04-25_to_30-04-25.xlsx"
_DEFAULTS = {
    "order_lines": {"period_name": "April"},
    "productivity": {"src_file": APRIL_FILE},
}
_EMPTY_FILES_TABLE = pa.schema(
    {
        "file_path": pa.string(),
        "dropped_at": pa.timestamp("us"),
        "file_bytes": pa.binary(),
    }
).empty_table()


def productivity_file(month):
    return f"Employee_Productivity_Report_01-{month:02}-25_to_28-{month:02}-25.xlsx"


def landed(table_name, rows):
    """Build a raw Arrow table from dicts, numbering the rows in input order.

    Omitted columns are null unless they have a default.
    """
    column_types = {
        c: pa.int64() if c in layouts.ID_COLUMNS else pa.string()
        for c in COLUMNS[table_name]
    }
    schema = pa.schema({**column_types, "src_file": pa.string(), "src_row": pa.int64()})
    records = []
    for row_number, row in enumerate(rows, 2):
        record = {
            "src_file": "a.xlsx",
            "src_row": row_number,
            **_DEFAULTS.get(table_name, {}),
            **row,
        }
        assert set(record) <= set(schema.names), record
        string_columns = [
            c
            for c in record
            if column_types.get(c) == pa.string() and record[c] is not None
        ]
        records.append({**record, **{c: str(record[c]) for c in string_columns}})
    return pa.Table.from_pylist(records, schema)


def make_tables(spark, months=REPORTING_MONTHS, **rows):
    """Build ``Tables`` from in-memory raw rows. Omitted exports are empty."""
    raw_dfs = {
        name: spark.createDataFrame(landed(name, rows.get(name, [])))
        for name in COLUMNS
    }
    return Tables(raw_dfs, months)


def write_exports(directory, without=(), **rows):
    """Write landed exports as Parquet in descending ``src_row`` order and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in set(COLUMNS) - set(without):
        arrow_table = landed(name, rows.get(name, [])).sort_by(
            [("src_row", "descending")]
        )
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    for name in (layouts.EXPORT_FILES, layouts.SUMMARY_FILES):
        pq.write_table(_EMPTY_FILES_TABLE, directory / f"{name}.parquet")
    return str(directory)


class _DirtyDataGenerator:
    """Samples from small value pools to produce duplicate keys, ties and offsetting amounts."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, *options):
        return self.random.choice(options)

    def name(self, prefix, cardinality):
        number = self.one(
            0, self.random.randrange(cardinality), self.random.randrange(cardinality)
        )
        name = f"{prefix} {number}"
        edge_cases = (
            None,
            "",
            " ",
            f"\xa0{name}\t\n",
            name.upper(),
            f'{name}, "é"\nñ',
            "😀",
            "～",
        )
        return name if self.random.random() < 0.85 else self.one(*edge_cases)

    def zone(self):
        return self.one(
            "West", "West", " West", "East", "North", "Unmapped", self.name("Zone", 3)
        )

    def key(self, upper_bound):
        return self.one(
            None, 7, 7, *(self.random.randrange(-3, upper_bound) for _ in range(6))
        )

    def number(self):
        return self.one(
            *("1", "2", "5", "10", "10", "25", "2.5", "0.5", "100", "-10", "-2.5", "0")
            * 2,
            *(
                None,
                "",
                "NaN",
                "1,250",
                "12 pcs",
                " 7 ",
                "1.25E+02",
                "+.5",
                "0.00005",
                "1e30",
            ),
        )

    def time(self):
        day = f"{self.one(2024, 2025, 2025)}-{self.random.randint(1, 12):02}-{self.one(10, 30, 31)}"
        return self.one(
            day, f"{day} 09:30:00", f" {day} 23:59:59", f"{day}T01:00:00", None, "soon"
        )

    def date(self):
        day = f"{self.one(1, '07', 13, 30, 31)}/{self.one(3, '04', 5, 6, 7, 8)}/2025"
        return self.one(*[day] * 12, None, "7/5/25", "2025-05-07", f"{day} ")

    def wrapped(self, cell):
        return (
            cell
            if cell is None
            else self.one(f'="{cell}"', f'="{cell}"', f' ="{cell}" ', cell)
        )

    def flag(self):
        return self.one("True", "TRUE", "true", "true", "False", "true ", "1", None)

    def rows(self, count, file_names, row_factory):
        """Generate rows with random source files. About 10% duplicate an earlier row's values."""
        records = []
        for _ in range(count):
            records.append(
                self.one(*records)
                if records and self.random.random() < 0.1
                else row_factory()
            )
        return [
            {**row, "src_file": self.one(*file_names), "src_row": index * 700}
            for index, row in enumerate(records)
        ]


def _generate_order_line(m):
    return {
        "visit_id": m.key(300),
        "outlet_id": m.key(60),
        "order_date": m.time(),
        "period_name": m.one(*REPORTING_MONTHS * 3, "March", "MAY", "May ", None),
        "rep": m.name(m.one("Ana", "Émil"), 6),
        "rep_level": m.name("L", 3),
        "zone_name": m.zone(),
        "region_name": m.name("Region", 4),
        "outlet_type": m.name("Type", 9),
        "product": m.one(None, m.name("Product", 30), m.name("Product", 30)),
        "category": m.name("Category", 24),
        "division": m.name("Division", 3),
        "qty": m.number(),
        "net": m.number(),
        "reason_cat": m.name("Cause", 3),
        "reason": m.name("Reason", 25),
    }


def _generate_outlet(m):
    return {
        "outlet_id": m.key(70),
        "zone_name": m.zone(),
        "territory": m.name("Territory", 3),
        "outlet_type": m.name("Type", 9),
        "channel": m.one("GT", "MT", " MT", "mt", "", None),
    }


def _generate_roster_row(m):
    cells = {
        "rep": m.name(m.one("Ana", "Idle", "Idle"), 9),
        "designation": m.name("Role", 4),
        "rep_level": m.name("L", 3),
        "region_name": m.name("Region", 30),
        "is_active": m.flag(),
        "is_field": m.flag(),
        "joined_on": m.time(),
    }
    return {column: m.wrapped(cell) for column, cell in cells.items()}


def _generate_beat(m):
    cells = {
        "beat": m.name("Beat", 9),
        "is_active": m.flag(),
        "mapped_outlets": m.number(),
    }
    return {column: m.wrapped(cell) for column, cell in cells.items()}


def _generate_productivity_row(m):
    return {
        "rep": m.name("Ana", 8),
        "position_name": m.name("Post", 3),
        "user_status": m.one("Active", "Active", "active", "Active ", None),
        **{column: m.number() for column in ("tc", "pc", "present_days", "total_days")},
    }


def _generate_beat_coverage_row(m):
    return {"beat": m.name("Beat", 25), "zone_name": m.zone(), "net": m.number()}


def _generate_pivot_row(m):
    return {
        "manager": m.one(
            None, None, None, m.name("Manager", 4), m.one("Unmapped", "Boss")
        ),
        "rep_code": m.one(None, None, m.name("Code", 9)),
        "rep": m.one(None, None, m.name("Ana", 9)),
        "product": m.name("Product", 40),
        **{
            layouts.pivot_column(month): m.one(None, m.number())
            for month in REPORTING_MONTHS
        },
    }


def _generate_visit_line(m):
    return {
        "visit_id": m.key(150),
        "visit_date": m.date(),
        "rep": m.name("Ana", 6),
        "distributor": m.name("Distributor", 8),
        "beat": m.name("Beat", 20),
        "shop": m.name("Shop", 120),
        "product": m.name("Product", 50),
        "units": m.number(),
        "net": m.number(),
    }


def generate_dirty_exports(seed):
    """Generate dirty rows for all eight exports, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    files = ("B.xlsx", "a.xlsx", "a_2.xlsx", "é.xlsx")
    monthly_files = (
        *map(productivity_file, range(3, 9)),
        productivity_file(13),
        "no stamp.xlsx",
    )
    table_specs = {
        "order_lines": (900, files, _generate_order_line),
        "outlets": (120, files, _generate_outlet),
        "roster": (260, files, _generate_roster_row),
        "beats": (30, files, _generate_beat),
        "productivity": (120, monthly_files, _generate_productivity_row),
        "beat_coverage": (60, files, _generate_beat_coverage_row),
        "upc_pivot": (250, files, _generate_pivot_row),
        "visit_lines": (300, files, _generate_visit_line),
    }
    return {
        name: generator.rows(
            count, file_names, lambda row_factory=row_factory: row_factory(generator)
        )
        for name, (count, file_names, row_factory) in table_specs.items()
    }
