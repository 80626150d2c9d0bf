"""End-to-end CLI tests, from synthetic export files to a published report and a CSV file."""

from pathlib import Path

import pytest

from beatledger.cli import main
from beatledger.jobs.streams import DAILY_SALES_TABLE
from beatledger.sinks.store import Store
from beatledger.sources import layouts
from tests.support.documents import load_document
from tests.support.files import (
    make_drop_folder,
    make_export_file,
    make_workbook,
    write_files,
)
from tests.support.frames import table

ORDERS = [
    dict(
        visit_id=n,
        period_name="May",
        rep=rep,
        zone_name=zone,
        product="P",
        net=10 * n,
        order_date="2025-05-02",
    )
    for n, (rep, zone) in enumerate(
        [("Ana", "West"), ("Bo", "West"), ("Dan", "West"), ("Al", "East")], 1
    )
]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return Path(capsys.readouterr().out.strip())

    return run_cli


def test_refresh_enrich_and_export(run, tmp_path):
    write_files(tmp_path, make_drop_folder("drop", orders=ORDERS))
    report_dir = tmp_path / "report"
    document = load_document(
        run("refresh", tmp_path / "drop", report_dir, "--from-files", "--months", "May")
    )
    assert [(row["month"], row["net"]) for row in document["monthly"]] == [("May", 100)]
    assert "channel_check" not in document["quality"]

    lines = [dict(visit_id=1, visit_date="2/5/2025", shop="S", net=10)]
    enrichment_files = {
        "ProductPerformance_1.xlsx": make_export_file(
            layouts.PERFORMANCE_EXPORT, lines, layout=layouts.VISIT_LINES
        ),
        "ProductPerformance_2.xlsx": make_workbook({"S": [["Shop Channel"]]}),
    }
    source_dir = write_files(tmp_path / "extras", enrichment_files)
    path = run("enrich", source_dir, report_dir, "--from-files", "--bands", 7, 14)
    assert f"report.json\t{path}" in str(run("status", report_dir)).splitlines()
    document = load_document(path)
    assert document["rfm"]["bands"] == {"active": 7, "risk": 14}
    assert (document["rfm"]["scope_net_pct"], document["quality"]["channel_check"]) == (
        10,
        True,
    )

    view_options = [
        "--where",
        "zone_name",
        "West",
        "--search",
        "AN",
        "--sort-by",
        "net",
        "--descending",
    ]
    (csv_file,) = run(
        "export",
        report_dir,
        tmp_path / "csv",
        "--section",
        "rep_scorecard",
        *view_options,
    ).glob("part-*")
    assert [
        line.split(",")[0] for line in csv_file.read_text("utf-8-sig").splitlines()
    ] == ["rep", "Dan", "Ana"]


def test_refresh_folders(spark, run, tmp_path):
    areas_dir = write_files(
        tmp_path / "areas", make_drop_folder("a", orders=ORDERS) | make_drop_folder("b")
    )
    metrics = spark.read.json(str(run("refresh-folders", areas_dir, tmp_path / "out")))
    assert table(metrics, "tc") == [(0,), (4,)]
    metrics = run(
        "refresh-folders", areas_dir, tmp_path / "out", "--months", "2024-05", "2025-05"
    )
    assert table(spark.read.json(str(metrics)), "tc") == [(0,), (4,)]


def test_refresh_all(run, tmp_path):
    custom_date_orders = [dict(ORDERS[0], visit_id=9, order_date="2 May 2025")]
    contents = make_drop_folder("a", orders=ORDERS) | make_drop_folder(
        "b", orders=custom_date_orders
    )
    areas_dir = write_files(tmp_path / "areas", contents)
    options = ["--months", "2025-05", "--date-format", "d MMM yyyy"]
    assert (
        load_document(run("refresh-all", areas_dir, tmp_path / "out", *options))[
            "kpis"
        ]["tc"]
        == 5
    )


def test_land_once_then_analyse_and_audit(spark, run, tmp_path):
    named_month_orders = [dict(ORDERS[0], visit_id=9, order_date="02-May-2025")] * 2
    contents = make_drop_folder("a", orders=ORDERS) | make_drop_folder(
        "b", orders=named_month_orders
    )
    areas_dir = write_files(tmp_path / "areas", contents)
    landed_dir = run("land-all", areas_dir, tmp_path / "landed")

    def run_and_read(command, source_dir, *options):
        return spark.read.parquet(
            str(run(command, source_dir, tmp_path / command, *options))
        )

    options = ["--section", "monthly_trend", "--months", "2025-05", "--infer-dates"]
    assert table(run_and_read("analyse", landed_dir, *options), "tc", "net") == [
        (5, 120)
    ]
    assert table(run_and_read("dates", landed_dir), "format_name") == [
        ("iso",),
        ("named",),
    ]
    assert table(run_and_read("repeats", areas_dir), "src_row", "first_row") == [(3, 2)]


def test_update_jobs_run_on_freshly_landed_tables(spark, run, tmp_path):
    write_files(tmp_path, make_drop_folder("drop", orders=ORDERS))
    source_dir = run("land", tmp_path / "drop", tmp_path / "landed")
    assert (
        spark.read.parquet(str(run("merge", source_dir, tmp_path / "merged"))).count()
        == 4
    )
    assert (
        spark.read.parquet(str(run("update", source_dir, tmp_path / "figures"))).count()
        == 4
    )
    daily_store = Store(
        spark,
        run(
            "stream",
            source_dir,
            tmp_path / "daily",
            "--job",
            "daily-sales",
            "--text-ids",
        ),
    )
    assert table(daily_store.read(DAILY_SALES_TABLE), "zone_name", "net") == [
        ("East", 40),
        ("West", 60),
    ]


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("land", tmp_path / "nowhere", tmp_path / "out")
    assert "does not exist" in capsys.readouterr().err
