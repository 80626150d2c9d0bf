import pytest

from beatledger.jobs import reporting
from tests.support.frames import make_df, table

REPS = [
    ("Éva", "West", 5),
    ("eve", "West", 9),
    ("ÉVORA", "West", 5),
    ("é.v%", "East", None),
]


@pytest.fixture
def reps(spark):
    return make_df(spark, "rep STRING, zone_name STRING, net INT", REPS)


def test_search_ignores_case_but_not_accents_and_breaks_ties_by_key(reps):
    view_df = reporting.build_table_view(
        reps, ["rep"], "net", search="éV", facets={"zone_name": "West"}
    )
    rows = table(view_df, "rank_no", "rep", "match_count", "table_count")
    assert rows == [(1, "ÉVORA", 2, 4), (2, "Éva", 2, 4)]


@pytest.mark.parametrize("text", [".", "%"])
def test_search_treats_wildcards_as_literals(reps, text):
    assert table(
        reps.filter(reporting.build_filter_condition(text, ["rep"])), "rep"
    ) == [("é.v%",)]


def test_nulls_sort_last_in_both_directions(reps):
    for descending in (True, False):
        view_df = reporting.build_table_view(
            reps, ["rep"], "net", descending, facets={"zone_name": ""}
        )
        assert table(view_df, "rank_no", "net")[-1] == (4, None)


def test_shared_filters_are_stateless_and_skip_sections_without_the_column(spark, reps):
    sections = {
        "reps": reps,
        "shops": make_df(spark, "seg STRING", [("New",), ("Churned",)]),
    }

    def count_filtered_rows(**filters):
        return [
            df.count()
            for df in reporting.apply_shared_filters(sections, filters).values()
        ]

    assert count_filtered_rows(zone_name="East", seg="Churned") == [1, 1]
    assert count_filtered_rows(zone_name="West") == [3, 2]
    assert count_filtered_rows(zone_name="", manager="M") == [4, 2]
    with pytest.raises(ValueError, match="cannot share"):
        count_filtered_rows(rep="eve")
