"""Tests for publishing and enriching the full report."""

import json
import re

import pyarrow.parquet as pq
import pytest

from beatledger.errors import InvalidReportError, MissingColumnError, MissingInputError
from beatledger.jobs import loading
from beatledger.jobs.reporting import Report, enrich_report, publish, refresh_report
from beatledger.parallel import run_concurrently
from tests.support.documents import load_document, nest_by_path
from tests.support.exports import landed, make_tables, write_exports
from tests.support.frames import assert_matches_sql, run_sql, table

MINIMAL_CORE_SECTIONS = ("headline_kpis", "rep_scorecard")
OPTIONAL_TABLES = ("upc_pivot", "visit_lines")


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    return refresh_report(
        spark, awkward, tmp_path_factory.mktemp("report"), label="Spring"
    )


def load_report_document(report):
    return load_document(report.document_path)


def records(name, source):
    columns, rows = run_sql(name, source)
    return [dict(zip(columns, row)) for row in rows]


def test_sections_and_table_of_contents_match_sql(published, awkward):
    contents = published.contents().collect()
    blocks = [row.block_name for row in contents]
    assert {name: blocks.count(name) for name in blocks} == {
        "core": 24,
        "pivot": 7,
        "lines": 5,
        "rfm": 4,
    }
    for name, _, row_count, net_total in contents:
        assert_matches_sql(published.section(name), name, awkward)
        rows = records(name, awkward)
        net_values = [row["net"] for row in rows if "net" in row]
        assert (row_count, net_total) == (
            len(rows),
            pytest.approx(sum(net_values)) if net_values else None,
        )


def test_document_nests_sections_in_display_order(published, awkward):
    document = load_report_document(published)
    assert nest_by_path(published.document()) == document
    assert json.loads("".join(published.document_text())) == document
    assert list(document) == [
        "kpis",
        "monthly",
        "arc",
        "people",
        "users",
        "nosale",
        "outlets",
        "category",
        "quality",
        "assortment",
        "hierarchy",
        "distributors",
        "rfm",
    ]
    assert document["kpis"]["quarter"] == "Spring"
    assert [row["month"] for row in document["monthly"]] == [
        "April",
        "May",
        "June",
        "July",
        "August",
    ]
    reps = sorted(
        records("rep_scorecard", awkward), key=lambda row: (-row["net"], row["rep"])
    )
    assert [row["user"] for row in document["users"]] == [row["rep"] for row in reps]
    worklist = sorted(
        records("lapsed_worklist", awkward), key=lambda row: row["rank_no"]
    )
    assert [row["shop"] for row in document["rfm"]["rows"]] == [
        row["shop"] for row in worklist
    ]
    category = document["category"]
    assert len(category["matrix"]) == 19
    for matrix_row in category["matrix"]:
        assert [cell["zone"] for cell in matrix_row["cells"]] == category["zones"]
    for matrix_row in category["cat_by_type"]:
        assert [cell["type"] for cell in matrix_row["cells"]] == category["types"]


def test_document_uses_dashboard_keys_instead_of_column_names(published):
    document = load_report_document(published)
    # The headline KPIs are the only place where the dashboard itself uses "present_days".
    del document["kpis"]["present_days"]
    keys = set(re.findall(r'"(\w+)":', json.dumps(document)))
    column_names = {
        "period_name",
        "zone_name",
        "present_days",
        "line_count",
        "rank_no",
        "product",
    }
    assert {"month", "zone", "days", "lines", "name"} <= keys
    assert not column_names & keys


def test_document_totals_reconcile_across_sections(published):
    document = load_report_document(published)
    kpis, rfm = document["kpis"], document["rfm"]
    assert kpis["pc"] + document["nosale"]["total"] == kpis["tc"]
    for rows in (
        document["monthly"],
        document["users"],
        document["hierarchy"]["managers"],
    ):
        assert sum(row["tc"] for row in rows) == kpis["tc"]
        assert sum(row["net"] for row in rows) == pytest.approx(kpis["net"])
    assert sum(segment["n"] for segment in rfm["segments"]) == rfm["outlets"]
    assert document["distributors"]["repeat"]["total"] == rfm["outlets"]
    assert {"manager", "skus"} <= set(document["users"][0])
    assert "cat" in document["assortment"]["skus"][0]


def test_rerun_without_optional_exports_overwrites_entire_report(
    spark, awkward, tmp_path
):
    output = tmp_path / "report"
    refresh_report(spark, awkward, output, only=MINIMAL_CORE_SECTIONS)
    with Report(spark, output).store.change() as transaction:
        publish(transaction, {"extra": {"old": lambda: spark.range(1)}})
    report = refresh_report(
        spark, write_exports(tmp_path / "empty", without=OPTIONAL_TABLES), output
    )
    assert table(report.contents().groupBy("block_name").count()) == [("core", 24)]
    document = load_report_document(report)
    assert (document["users"], document["kpis"]["tc"], document["people"]["idle"]) == (
        [],
        0,
        0,
    )
    assert list(document)[-1] == "quality"


def test_year_month_periods_distinguish_same_month_across_years(spark, tmp_path):
    orders = [("2024-04-02", 1), ("2025-03-31", 2), ("2025-04-02", 4), (None, 8)]
    source = write_exports(
        tmp_path / "source",
        order_lines=[
            dict(visit_id=net, order_date=day, net=net) for day, net in orders
        ],
        productivity=[dict(present_days=3)],
        upc_pivot=[dict(rep="R", product="P", april_upc=5)],
    )
    sections = ["monthly_trend", *MINIMAL_CORE_SECTIONS]
    refresh_report(
        spark, source, tmp_path / "report", ["2024-04", "2025-04"], only=sections
    )
    document = load_report_document(enrich_report(spark, source, tmp_path / "report"))
    monthly = [(row["month"], row["net"], row["days"]) for row in document["monthly"]]
    assert monthly == [("2024-04", 1, 0), ("2025-04", 6, 3)]
    assert document["kpis"]["quarter"] == "2024-04–2025-04"
    assert document["assortment"]["months"] == ["2025-04"]


def test_enrichment_adds_available_sections_and_preserves_existing_ones(
    spark, tmp_path
):
    output = tmp_path / "report"
    core_source = write_exports(
        tmp_path / "core", order_lines=[dict(visit_id=1, rep="R", net=200)]
    )
    initial_store = refresh_report(
        spark, core_source, output, only=MINIMAL_CORE_SECTIONS
    ).store
    assert (
        enrich_report(spark, core_source, output).store.version == initial_store.version
    )

    pivot_rows = [dict(manager="M", rep="R", product="P", may_upc=1)]
    pivot_source = write_exports(
        tmp_path / "pivot", without=["order_lines"], upc_pivot=pivot_rows
    )
    enriched_document = load_report_document(enrich_report(spark, pivot_source, output))
    assert (
        load_report_document(enrich_report(spark, pivot_source, output))
        == enriched_document
    )
    assert enriched_document["users"][0]["manager"] == "M"
    assert "cat" not in enriched_document["assortment"]["skus"][0]

    undated_source = write_exports(
        tmp_path / "lines", without=["order_lines"], visit_lines=[dict(net=50)]
    )
    report = enrich_report(spark, undated_source, output)
    merged_document = load_report_document(report)
    assert merged_document.pop("distributors")["coverage_of_national"] == 25
    assert merged_document == enriched_document
    assert report.store.locations("headline_kpis") == initial_store.locations(
        "headline_kpis"
    )


@pytest.mark.parametrize("measure", ["double('NaN')", "array(1D, double('-inf'))"])
def test_publish_rejects_non_finite_values(spark, awkward, tmp_path, measure):
    original_document = load_report_document(
        refresh_report(spark, awkward, tmp_path, only=["zero_sale_beats"])
    )
    store = Report(spark, tmp_path).store
    with pytest.raises(InvalidReportError, match="bad"), store.change() as transaction:
        publish(
            transaction,
            {"core": {"bad": lambda: spark.sql(f"SELECT {measure} AS figure")}},
        )
    report = Report(spark, tmp_path)
    assert (list(report.sections()), load_report_document(report)) == (
        ["zero_sale_beats"],
        original_document,
    )


def test_missing_inputs_and_columns_raise_before_any_write(spark, tmp_path):
    source = write_exports(tmp_path / "source", without=["beats"])
    output = tmp_path / "report"
    with pytest.raises(MissingInputError, match="required input beats"):
        refresh_report(spark, source, output)
    pq.write_table(
        landed("beats", []).drop_columns("is_active"), f"{source}/beats.parquet"
    )
    with pytest.raises(
        MissingColumnError, match="beats lacks required columns: is_active"
    ):
        refresh_report(spark, source, output)
    with pytest.raises(MissingInputError, match="no report"):
        enrich_report(spark, source, output)
    assert not output.exists()


def test_failed_table_load_is_attempted_once_across_concurrent_readers(
    spark, monkeypatch
):
    attempts = []

    def fail_load(raw_df):
        attempts.append(raw_df)
        raise InterruptedError

    monkeypatch.setattr(loading, "load_outlets", fail_load)
    tables = make_tables(spark)
    with pytest.raises(InterruptedError):
        run_concurrently(spark, [lambda: tables.outlets] * 5)
    assert len(attempts) == 1
