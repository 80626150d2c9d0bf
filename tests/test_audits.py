"""Tests for the export data quality audits. Invalid values and misspelt names are synthetic."""

from pyspark.sql.functions import lit

from beatledger.jobs import loading, quality
from tests.support.exports import COLUMNS, make_tables, write_exports
from tests.support.frames import table


def test_distinguishes_invalid_values_from_blanks_and_zeros(spark, tmp_path):
    lines = [dict(net=cell) for cell in ("0", " 7 ", None, "\xa0", "NaN", "1,250")]
    counts_df = quality.run_junk_cells(
        spark, write_exports(tmp_path, ["visit_lines"], order_lines=lines)
    )
    assert table(counts_df.filter("junk > 0")) == [
        ("order_lines", "net", 6, 2, 2, "1,250")
    ]
    assert counts_df.filter("table_name = 'visit_lines'").isEmpty()


def test_only_earlier_copies_of_a_visit_are_stale(spark):
    records = [("a", 1, 10), ("a", 1, 10), ("b", 1, 25), ("a", 2, 35), ("a", None, 99)]
    lines = [dict(src_file=file, visit_id=n, net=net) for file, n, net in records]
    inflation_df = quality.overlap_inflation(
        make_tables(spark, order_lines=lines).order_lines
    )
    assert table(inflation_df) == [("April", 80, 1, 20, 25)]


def test_audit_covers_every_column_parsed_by_loaders(spark, tmp_path, monkeypatch):
    parsed_columns = []
    raw_dfs = make_tables(spark).raw
    for parser in ("number_or_zero", "parse_time", "parse_day_first"):
        monkeypatch.setattr(
            loading,
            parser,
            lambda column, *_: parsed_columns.append((table_name, column)) or lit(0),
        )
    for table_name in COLUMNS:
        getattr(loading, f"load_{table_name.removeprefix('upc_')}")(raw_dfs[table_name])
    audit_df = quality.run_junk_cells(spark, write_exports(tmp_path))
    assert table(audit_df, "table_name", "column_name") == sorted(parsed_columns)


def test_formula_wrapped_cells_are_unwrapped_before_validation(spark, tmp_path):
    source_dir = write_exports(
        tmp_path,
        roster=[dict(joined_on=cell) for cell in ('="2025-05-07"', '=""', '="soon"')],
        beats=[dict(mapped_outlets='="12"')],
        upc_pivot=[dict(may_upc="-")],
    )
    assert table(quality.run_junk_cells(spark, source_dir).filter("junk > 0")) == [
        ("roster", "joined_on", 3, 1, 1, "soon"),
        ("upc_pivot", "may_upc", 1, 0, 1, "-"),
    ]


def test_visit_reexported_under_another_period_is_stale_in_its_reported_month(spark):
    records = [
        ("a", 1, "August", 100),
        ("b", 1, "September", 100),
        ("a", 2, "April", 50),
        ("b", 2, "May", 50),
        ("a", 3, "March", 9),
        ("b", 3, "June", 8),
    ]
    lines = [
        dict(src_file=f, visit_id=n, period_name=month, net=net)
        for f, n, month, net in records
    ]
    tables = make_tables(spark, order_lines=lines)
    inflation_df = quality.overlap_inflation(tables.order_lines)
    assert table(inflation_df) == [
        ("April", 100, 1, 50, 50),
        ("August", 100, 1, 100, 100),
        ("June", 8, 0, 0, 0),
    ]
    reported_df = tables.monthly_trend.filter("tc > 0")
    assert table(inflation_df, "period_name", "net") == table(
        reported_df, "period_name", "net"
    )


def test_suggests_likely_spelling_for_unmatched_rep_name(spark):
    tables = make_tables(
        spark,
        order_lines=[
            dict(visit_id=n, rep=r)
            for n, r in enumerate(["Éva Lo", "ÉVA  LO", "Eva Lo"])
        ],
        productivity=[dict(rep="Éva Lo")],
    )
    unmatched_df = quality.find_unmatched_rep_names(
        tables.all_visits, tables.productivity
    )
    assert table(unmatched_df, "rep", "likely_name") == [
        ("Eva Lo", None),
        ("ÉVA  LO", "Éva Lo"),
    ]
