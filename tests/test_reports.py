"""Test analyses and reports with non-default parameters on a small crash dataset."""

from __future__ import annotations

import pytest

from kerbline.analyses.areas import lga_crash_ranking, lga_severity_share
from kerbline.analyses.drilldowns import lga_month_drilldown, location_crash_history
from kerbline.analyses.hotspots import (
    hotspot_locations,
    hotspot_recurrence,
    location_concentration,
)
from kerbline.reports.lga import (
    REPORT_CHOICES_TABLE,
    fetch_monthly_report,
    lga_monthly_report,
)
from kerbline.sources.runs import read_published
from tests.builders import RawFiles, make_crash_number
from tests.comparison import assert_same_rows

# One (node_id, lga_name, accident_date, severity) tuple per crash.
CRASHES = [
    ("1", "DUNMARROW", "2020-05-01", "2"),
    ("1", "DUNMARROW", "2020-05-01", "2"),
    ("1", "DUNMARROW", "2020-05-04", "3"),
    ("2", "TELLA-MIR", "2021-05-09", "1"),
    ("2", "TELLA-MIR", "2021-06-08", "3"),
    ("2", "TELLA-MIR", "2021-06-18", "3"),
    ("3", "KELVARRA", "2021-01-01", "3"),
    ("-1", "KELVARRA", "2021-01-01", "2"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    files = RawFiles()
    for node_id, lga_name, accident_date, severity in CRASHES:
        files.whole_crash(
            node_id=node_id,
            lga_name=lga_name,
            accident_date=accident_date,
            severity=severity,
        )
    return files.write(tmp_path_factory.mktemp("few"))


def collect_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in df.collect()]


def test_lgas_use_dense_rank_and_locations_use_standard_rank(spark, source):
    lga_ranks = collect_tuples(
        lga_crash_ranking(spark, source), "lga_name", "rank", "share_of_state_pct"
    )
    assert lga_ranks == [
        ("DUNMARROW", 1, 42.9),
        ("TELLA-MIR", 1, 42.9),
        ("KELVARRA", 2, 14.3),
    ]
    assert collect_tuples(hotspot_locations(spark, source), "node_id", "rank") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_state_share_includes_crashes_without_location(spark, source):
    shares_df = lga_severity_share(spark, source, min_crashes=3)
    assert collect_tuples(shares_df, "lga_name", "pp_above_state") == [
        ("DUNMARROW", 16.7),
        ("TELLA-MIR", -16.7),
    ]


def test_recurrence_gap_is_null_for_single_crash(spark, source):
    gaps = collect_tuples(
        hotspot_recurrence(spark, source), "median_days_between", "shortest_gap_days"
    )
    assert gaps == [(1.5, 0), (20.0, 10), (None, None)]


def test_concentration_rounds_location_count_up(spark, source):
    concentration_df = location_concentration(spark, source, percentages=[33, 34, 100])
    assert_same_rows(
        concentration_df.collect(),
        [(33, 1, 3, 42.9), (34, 2, 6, 85.7), (100, 3, 7, 100.0)],
    )


def test_drilldowns_filter_by_parameters(spark, source):
    history_df = location_crash_history(spark, source, node_id=1).orderBy("position")
    assert collect_tuples(history_df, "accident_no") == [
        (make_crash_number(serial),) for serial in (3, 1, 2)
    ]
    monthly_df = lga_month_drilldown(spark, source, "TELLA-MIR", 2021)
    assert_same_rows(monthly_df.collect(), [("2021-05", 1, 1), ("2021-06", 2, 0)])


def test_on_demand_monthly_report_matches_published_report(spark, source, tmp_path):
    on_demand_rows = lga_monthly_report(
        spark, source, lga_name="TELLA-MIR", year=2021
    ).collect()
    assert on_demand_rows[-1] == ("TELLA-MIR", 2021, 13, "Year", 3, 1, 0, 3, 2, -0.5)
    lga_monthly_report(spark, source, str(tmp_path))
    assert (
        fetch_monthly_report(spark, str(tmp_path), "TELLA-MIR", 2021).collect()
        == on_demand_rows
    )
    assert read_published(spark, str(tmp_path), REPORT_CHOICES_TABLE).count() == 2 * 9
