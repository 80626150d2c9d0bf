"""Tests for per-file date format inference. The invalid values are synthetic."""

import re
from datetime import date, datetime

from pyspark.sql.functions import explode, lit

from beatledger.functions.time_formats import FORMATS, parse_in_format
from beatledger.jobs import dates, loading
from beatledger.sinks.store import Transaction
from tests.support.exports import write_exports
from tests.support.frames import assert_matches_sql, make_df, table
from tests.support.settings import CODEGEN_SETTINGS, spark_settings

# The JVM never JIT-compiles methods above this size, so they always run interpreted.
JIT_METHOD_LIMIT_BYTES = 8000

MAY_7 = datetime(2025, 5, 7)
JULY_5 = datetime(2025, 7, 5)
PARSE_CASES = {
    "2025-05-07": {"iso": MAY_7},
    "\xa02025-05-07 23:59:59\n": {"iso": datetime(2025, 5, 7, 23, 59, 59)},
    "5/7/2025": {"month_first": MAY_7, "day_first": JULY_5},
    "29/02/2024 00:00:01": {"day_first": datetime(2024, 2, 29, 0, 0, 1)},
    "7-mAY-2025": {"named": MAY_7},
    # This time falls in a daylight saving gap in the test session's time zone.
    "07-Sep-2025 00:30:00": {"named": datetime(2025, 9, 7, 0, 30)},
    "12/31/0001": {"month_first": datetime(1, 12, 31)},
    **dict.fromkeys(
        [None, "", "2025-5-7", "5/7/25", "29/2/2025", "0/1/2025", "1/1/0000"], {}
    ),
    **dict.fromkeys(
        ["7-Mai-2025", "7-June-2025", "31-Jun-2025", "٥/٧/٢٠٢٥", "10:00:00"], {}
    ),
    **dict.fromkeys(
        ["2025-05-07 24:00:00", "2025-05-07  10:00:00", "2025-05-07T10:00:00"], {}
    ),
    **dict.fromkeys(["2025-05-07 10:00", "2025-05-07 10:00:00 10:00:00"], {}),
}


def cells(column, **files):
    return [
        {"src_file": name, column: cell}
        for name, values in files.items()
        for cell in values
    ]


def test_parsing_requires_full_match_and_valid_timestamp(spark):
    df = make_df(spark, "cell STRING", [(cell,) for cell in PARSE_CASES])
    candidates_df = df.withColumn("format_name", explode(lit(list(FORMATS))))
    for cell, format_name, timestamp in candidates_df.select(
        "*", parse_in_format("cell")
    ).collect():
        assert timestamp == PARSE_CASES[cell].get(format_name), (cell, format_name)


def test_infers_format_matching_most_values_per_file(spark, tmp_path, caplog):
    ambiguous = ["5/7/2025"]
    mixed = ["2025-05-07", "13/5/2025"]
    unambiguous = ["5/7/2025", "13/7/2025", "2025-01-01", "soon", " ", None]
    source_dir = write_exports(
        tmp_path,
        order_lines=cells(
            "order_date",
            either=ambiguous,
            mixed=mixed,
            settled=unambiguous,
            odd=PARSE_CASES,
        ),
        roster=cells(
            "joined_on", staff=[' ="07-May-2025 " ', '=""'], junk=["-"], blank=[None]
        ),
        visit_lines=cells(
            "visit_date", either=ambiguous, mixed=mixed, wrapped=['="5/7/2025"']
        ),
    )
    store = dates.infer_date_formats(spark, source_dir, tmp_path / "out")
    may_7 = MAY_7.date()
    may_13 = date(2025, 5, 13)
    july_5 = JULY_5.date()
    assert table(store.read(dates.FORMATS_TABLE).filter("src_file != 'odd'")) == [
        ("order_lines", "either", "month_first", 1, 1, True, may_7, may_7),
        ("order_lines", "mixed", "iso", 2, 1, True, may_7, may_7),
        ("order_lines", "settled", "day_first", 4, 2, False, july_5, date(2025, 7, 13)),
        ("roster", "blank", None, 0, 0, False, None, None),
        ("roster", "junk", None, 1, 0, False, None, None),
        ("roster", "staff", "named", 1, 1, False, may_7, may_7),
        ("visit_lines", "either", "day_first", 1, 1, True, july_5, july_5),
        ("visit_lines", "mixed", "day_first", 2, 1, True, may_13, may_13),
        ("visit_lines", "wrapped", None, 1, 0, False, None, None),
    ]
    assert_matches_sql(
        store.read(dates.FORMATS_TABLE), "infer_date_formats", source_dir
    )
    timestamps_df = store.read(dates.TIMES_TABLE).filter("src_file = 'settled'")
    assert [row[-1] for row in table(timestamps_df)] == [
        JULY_5,
        datetime(2025, 7, 13),
        *[None] * 4,
    ]
    assert "the dates of 5 files can be read in two ways" in caplog.text


def test_timestamp_parsing_codegen_stays_under_jit_method_limit(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    original_replace = Transaction.replace

    def explain_and_replace(transaction, name, df):
        if name == dates.TIMES_TABLE:
            df.explain("codegen")
        original_replace(transaction, name, df)

    monkeypatch.setattr(Transaction, "replace", explain_and_replace)
    with spark_settings(
        spark, {**CODEGEN_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        dates.infer_date_formats(spark, awkward, tmp_path)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES


def test_every_row_gets_timestamp_or_null_including_duplicates_and_invalid_values(
    spark, tmp_path
):
    unambiguous_dates = dict(
        iso="2025-01-13",
        month_first="1/13/2025",
        day_first="13/1/2025",
        named="13-Jan-2025",
    )
    files = {
        name: [*PARSE_CASES, *PARSE_CASES, *[cell] * 10]
        for name, cell in unambiguous_dates.items()
    }
    source_dir = write_exports(tmp_path, order_lines=cells("order_date", **files))
    with spark_settings(spark, CODEGEN_SETTINGS):
        rows = table(
            dates.infer_date_formats(spark, source_dir, tmp_path / "out").read(
                dates.TIMES_TABLE
            )
        )
    for name in FORMATS:
        expected = [by_format.get(name) for by_format in PARSE_CASES.values()] * 2 + [
            datetime(2025, 1, 13)
        ] * 10
        assert [timestamp for _, file, _, timestamp in rows if file == name] == expected


def test_loaders_use_inferred_formats_only_when_enabled(spark, tmp_path):
    source_dir = write_exports(
        tmp_path,
        order_lines=cells(
            "order_date", a=["5/7/2025", "31/1/2025", "2025-05-07"], b=["5/7/2025"]
        ),
        roster=cells("joined_on", staff=['="07-May-2025"']),
    )
    assert table(loading.run_load_roster(spark, source_dir), "joined_ts") == [(None,)]
    roster_df = loading.run_load_roster(spark, source_dir, infer_dates=True)
    assert table(roster_df, "joined_ts") == [(MAY_7,)]
    order_lines_df = loading.run_load_order_lines(spark, source_dir, infer_dates=True)
    assert [row[-1] for row in table(order_lines_df, "src_row", "order_ts")] == [
        JULY_5,
        datetime(2025, 1, 31),
        MAY_7,
        MAY_7,
    ]
