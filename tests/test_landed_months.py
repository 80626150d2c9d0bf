"""One landing feeds every single analysis, for any months. The exports are made up."""

import inspect
import re

import pytest

from beatledger.errors import MissingInputError, UnknownSectionError
from beatledger.functions.calendar import MONTHS
from beatledger.jobs import (
    activity,
    assortment,
    distributors,
    exports,
    outlets,
    products,
    quality,
    retention,
)
from beatledger.jobs.reporting import analyse
from beatledger.parallel import run_concurrently
from beatledger.sources import layouts
from tests.support.exports import write_exports
from tests.support.files import (
    make_drop_folder,
    make_export_file,
    make_files_df,
    make_pivot_file,
    make_workbook,
    write_files,
)
from tests.support.frames import table

ORDERS = [
    dict(visit_id=n, order_date=day, period_name=period, net=2**n, rep="R", product="P")
    for n, (day, period) in enumerate(
        [
            ("2024-04-02", "April"),
            ("2025-04-02", "April"),
            ("2025-03-31", "April"),
            ("02-Apr-2025", "April"),
            ("2024-12-30", "January"),
            ("2025-04-02", "april"),
            ("2025-04-02", None),
        ]
    )
]
NAMED_MONTH_ORDERS = [dict(ORDERS[3], visit_id=7, net=128)]
CONTENTS = {
    **make_drop_folder(
        "a", orders=ORDERS, productivity=[dict(rep="R", present_days=2)]
    ),
    "a/Secondary_Order_Dump_named.xlsx": make_export_file(
        layouts.ORDERS_EXPORT, NAMED_MONTH_ORDERS
    ),
    "a/ProductPerformance_1.xlsx": make_pivot_file(
        [dict(rep="R", product="P", april_upc=3)]
    ),
    "a/ProductPerformance_2.xlsx": make_export_file(
        layouts.PERFORMANCE_EXPORT,
        [
            dict(
                visit_id=1, visit_date="2/4/2025", rep="R", product="P", shop="S", net=2
            )
        ],
        layout=layouts.VISIT_LINES,
    ),
    "a/ProductPerformance_3.xlsx": make_workbook(
        {
            "S": [
                ["Visit Id", "Order In Unit", "Batch"],
                [2, 5, "B1"],
                [2, 5, "B2"],
                [2, 5, "B1"],
            ]
        }
    ),
}


@pytest.fixture(scope="module")
def landings(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landings")
    exports.land_drop_folder(spark, write_files(root, CONTENTS) + "/a", root / "plain")
    exports.land_drop_folders(make_files_df(spark, CONTENTS), root / "stored", MONTHS)
    return root


def get_scanned_partitions(rows):
    return set(
        re.findall(r"order_lines[^/]*/\w+=([\w-]+)/", " ".join(rows.inputFiles()))
    )


@pytest.mark.parametrize("landing", ["plain", "stored"])
@pytest.mark.parametrize(
    ("months", "options", "net", "opened"),
    [
        (["April"], {}, 143, {"2024-04", "2025-04", "April"}),
        (["2025-04"], {}, 6, {"2025-04"}),
        (["2024-04", "2025-01"], {}, 17, {"2024-04", "2025-01"}),
        (["2025-04"], {"date_formats": ["dd-MMM-yyyy"]}, 142, {"2025-04", "April"}),
        (["2025-04"], {"infer_dates": True}, 134, {"2025-04", "April"}),
        (["October"], {}, 0, set()),
    ],
)
def test_only_the_listed_months_are_opened(
    spark, landings, landing, months, options, net, opened
):
    trend = analyse(spark, landings / landing, "monthly_trend", months, **options)
    figures = dict(table(trend, "period_name", "net"))
    assert (list(figures), sum(figures.values()), get_scanned_partitions(trend)) == (
        months,
        net,
        opened,
    )


@pytest.mark.parametrize("landing", ["plain", "stored"])
def test_one_landing_serves_both_rules_for_repeats(spark, landings, landing):
    for whole_rows, units in ((False, 5), (True, 10)):
        velocity = analyse(
            spark, landings / landing, "sku_velocity", whole_rows=whole_rows
        )
        assert table(velocity, "units") == [(0,), (units,)]


def test_every_single_analysis_reads_a_store_and_follows_the_months(spark, landings):
    modules = (
        activity,
        assortment,
        distributors,
        outlets,
        products,
        quality,
        retention,
    )
    jobs = [
        job for m in modules for name, job in vars(m).items() if name.startswith("run_")
    ]

    def run(job):
        listed = (
            {"months": ["2025-04"]}
            if "months" in inspect.signature(job).parameters
            else {}
        )
        return job(spark, landings / "stored", **listed)

    results = run_concurrently(spark, (lambda job=job: run(job) for job in jobs))
    results = {
        job.__name__.removeprefix("run_"): rows for job, rows in zip(jobs, results)
    }
    whole_history = {
        name
        for name, rows in results.items()
        if get_scanned_partitions(rows) - {"2025-04"}
    }
    assert whole_history == {"booking_months", "junk_cells", "overlap_inflation"}
    assert table(results["rep_scorecard"], "net", "spd") == [(6, 3)]
    assert table(results["reconcile_upc"]) == [("R", "P", "2025-04", 1, 3, 2)]
    assert table(results["overlap_inflation"], "period_name", "net") == [("2025-04", 6)]


def test_an_analysis_needs_only_its_own_tables_and_names_a_missing_one(spark, tmp_path):
    source = write_exports(
        tmp_path, without=["outlets", "upc_pivot"], order_lines=ORDERS
    )
    assert table(analyse(spark, source, "product_sales", ["January"]), "net") == [(16,)]
    with pytest.raises(MissingInputError, match="upc_pivot is missing"):
        analyse(spark, source, "sku_movers")
    with pytest.raises(MissingInputError, match="outlets is missing"):
        outlets.run_zone_coverage(spark, source)
    with pytest.raises(UnknownSectionError, match="choose from"):
        analyse(spark, source, "sales")
    with pytest.raises(ValueError, match="month names"):
        activity.run_monthly_trend(spark, source, ["Apr"])
