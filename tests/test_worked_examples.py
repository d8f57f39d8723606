"""Small synthetic test cases with hand-calculated results, so they do not depend on a reference implementation."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from floodrate.functions.rates import RATES
from floodrate.plans.changes import queries as changes
from floodrate.plans.landing import queries as landing
from floodrate.plans.pages import queries as pages
from floodrate.plans.pages.jobs import convert_pages
from floodrate.plans.rates import queries as rates
from floodrate.plans.records import queries as records
from floodrate.plans.steps import queries as steps
from floodrate.plans.updates import queries as updates
from floodrate.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import DEFAULT_TERM, make_year_overrides, terms, write_tables

TRACT = DEFAULT_TERM["censusTract"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query over policy terms, each specified as overrides of ``DEFAULT_TERM``."""
    return lambda query, *overrides, **tables: query(
        spark, write_tables(tmp_path, policies=terms(*overrides), **tables)
    )


def make_rate_overrides(*values):
    return {
        name: None if value is None else Decimal(value)
        for name, value in zip(RATES, values)
    }


def make_policy_histories(**costs_by_tract):
    return [
        make_year_overrides(*year_cost, censusTract=tract)
        for tract, costs in costs_by_tract.items()
        for year_cost in costs.items()
    ]


def make_term(year, **overrides):
    dates = {
        "policyEffectiveDate": date(year, 6, 1),
        "policyTerminationDate": date(year + 1, 6, 1),
    }
    building = {
        "originalConstructionDate": date(1980, 1, 1),
        "totalBuildingInsuranceCoverage": 1,
    }
    return dates | building | {"reportedZipCode": "00001"} | overrides


def update(day, **overrides):
    timestamps = dict.fromkeys(("released_at", "received_at"), datetime(2026, 4, day))
    return (
        DEFAULT_TERM | timestamps | {"update_id": day, "withdrawn": False} | overrides
    )


def test_cohort_date_boundaries(run):
    dates = [
        date(2021, 3, 31),
        date(2021, 4, 1),
        date(2022, 3, 31),
        date(2022, 4, 1),
        None,
    ]
    rows = [{"policyEffectiveDate": day} for day in dates]
    assert_rows(
        run(rates.clean_rating_cohort, *rows).select("policyEffectiveDate"),
        zip(dates[1:3]),
    )
    assert_rows(
        run(changes.renewal_cohort, *rows).select("DaysSinceMarch2021"),
        zip([31, 395, 396]),
    )


def test_renewal_cohort_includes_first_quarter_inceptions_of_any_year(run):
    included_dates = [date(2020, 12, 31), date(2021, 3, 31), date(2023, 2, 1)]
    rows = (
        {"originalNBDate": day}
        for day in [*included_dates, date(2021, 4, 1), date(2023, 4, 1), None]
    )
    assert_rows(
        run(changes.renewal_cohort, *rows).select("originalNBDate"), zip(included_dates)
    )


def test_only_listed_zone_codes_are_normalized(run):
    zones = {"A01": "A", "A30": "A", "V01": "V", "V30": "V", "AHB": "AH", "AOB": "AO"}
    zones |= {code: code for code in ("A00", "A1", "A31", "A99", "AE", "a01", " ")}
    cohort = run(
        rates.clean_rating_cohort, *({"ratedFloodZone": code} for code in zones)
    )
    assert_rows(cohort.select("ratedFloodZone", "FloodZoneType"), zones.items())


def test_zero_rates_are_treated_as_null_only_when_all_four_are_zero(run):
    rows = [
        make_rate_overrides(0, 0, 0, 0),
        make_rate_overrides(0, 0, 0, None),
        make_rate_overrides(1, 2, 3, 4),
    ]
    summary = run(
        rates.tract_rate_summary,
        *rows,
        make_rate_overrides(0, 0, 0, 0) | {"ratedFloodZone": "X"}
    )
    assert_rows(
        summary.drop("censusTract"),
        [("AE", 0.5, 1.0, 1.5, 4.0), ("X", None, None, None, None)],
    )


def test_base_and_later_terms_join_many_to_many(run):
    same_key_rows = [
        make_year_overrides(0, 100),
        make_year_overrides(0, 200),
        make_year_overrides(1, 100),
        make_year_overrides(1, 100),
        make_year_overrides(1, 900),
    ]
    pairs = run(
        changes.first_year_cost_changes,
        *same_key_rows,
        *make_policy_histories(alone={0: 100})
    )
    assert_rows(
        pairs.select("PolicyCostChangePercent_year_1"),
        zip([0.0, 0.0, 2.0, -0.5, -0.5, 2.0]),
    )


def test_step_queries_compute_cost_change_and_capped_ratio_per_pair(run):
    same_key_rows = [
        make_year_overrides(0, 100),
        make_year_overrides(0, 200),
        make_year_overrides(1, 100),
        make_year_overrides(1, 150),
        make_year_overrides(1, 900),
    ]
    expected = [(0, 0.0, 0.0), (50, 0.5, 0.5), (800, 8.0, 2.0)]
    expected += [(-100, -0.5, -0.5), (-50, -0.25, -0.25), (700, 3.5, 2.0)]
    assert_rows(
        run(steps.cost_change, *same_key_rows).select("cost_change"),
        [row[:1] for row in expected],
    )
    assert_rows(
        run(steps.cap_ratio, *same_key_rows).select("uncapped_ratio", "ratio"),
        [row[1:] for row in expected],
    )


def test_one_to_one_matching_deduplicates_records_and_excludes_ambiguous_matches(run):
    late_inception_rows = [
        make_year_overrides(year, 100, originalNBDate=date(2022, 2, 1))
        for year in (0, 1)
    ]
    rows = [
        make_year_overrides(0, 100),
        make_year_overrides(0, 100),
        make_year_overrides(1, 130),
        make_year_overrides(2, 140),
        make_year_overrides(2, 150),
        make_year_overrides(3, 0),
    ]
    assert_rows(
        run(changes.one_to_one_cost_changes, *rows, *late_inception_rows),
        [(1, 1, 3, "FL", TRACT, 100, 130, 0.3)],
    )


def test_year_over_year_change_compares_mean_costs_of_consecutive_years_only(run):
    rows = [
        *make_policy_histories(
            a={0: 100, 1: 150}, b={0: 100, 1: 1000}, c={0: 50, 1: 100}, gap={0: 1, 2: 1}
        ),
        *make_policy_histories(c={0: 150}),
    ]
    assert_rows(
        run(changes.year_over_year_cost_changes, *rows),
        [("FL", 1, 3, 2.5 / 3, 0.5, 1.7)],
    )


def test_zone_transitions_count_only_unambiguous_matches(run):
    zones_by_tract = {
        "a": ["A01", "A30"],
        "b": ["A07", "X"],
        "c": ["A", "X"],
        "twice": ["A", "X", "X"],
    }
    rows = [
        make_year_overrides(min(index, 1), 100, censusTract=tract, ratedFloodZone=zone)
        for tract, zones in zones_by_tract.items()
        for index, zone in enumerate(zones)
    ]
    assert_rows(
        run(changes.flood_zone_transitions, *rows),
        [(1, "A", "A", 1, 1 / 3), (1, "A", "X", 2, 2 / 3)],
    )


def test_rating_method_switch_uses_latest_strictly_earlier_legacy_term(run):
    new_method_rows = [
        make_year_overrides(year, 125, rateMethod="RatingEngine") for year in (1, 2)
    ]
    rows = [
        make_year_overrides(-1, 80),
        make_year_overrides(0, 100),
        make_year_overrides(0, 90),
        make_year_overrides(1, 70),
        *new_method_rows,
    ]
    expected = (TRACT, date(2010, 6, 1), date(2022, 6, 1), 365, 2, 5, 100, 125, 0.25)
    assert_rows(run(changes.rating_method_switch, *rows), [expected])


def test_trailing_mean_averages_rows_in_twelve_month_window(run):
    may_term = {"policyEffectiveDate": date(2022, 5, 31), "policyCost": 800}
    rows = [
        make_year_overrides(0, 100),
        make_year_overrides(0, 300),
        make_year_overrides(0, 0),
        may_term,
        make_year_overrides(1, 300, rateMethod="RatingEngine"),
    ]
    expected = [
        ("FL", date(2021, 6, 1), 2, 200.0, 0.0, 200.0, None),
        ("FL", date(2022, 5, 1), 1, 800.0, 0.0, 400.0, None),
        ("FL", date(2022, 6, 1), 1, 300.0, 1.0, 550.0, 0.5),
    ]
    assert_rows(run(records.monthly_cost_trend, *rows), expected)


def test_in_force_period_includes_start_date_and_excludes_end_date(run):
    expiring = make_term(
        2020,
        policyTerminationDate=date(2021, 7, 1),
        totalBuildingInsuranceCoverage=None,
    )
    cancelled = make_term(
        2021, cancellationDate=date(2021, 8, 1), rateMethod="RatingEngine"
    )
    metrics_by_month = {4: (1, 0, 0), 5: (1, 0, 0), 6: (2, 1, 1), 7: (1, 1, 1)}
    expected = [
        (TRACT, date(2021, month, 1), *metrics)
        for month, metrics in metrics_by_month.items()
    ]
    assert_rows(run(records.policies_in_force_by_month, expiring, cancelled), expected)


def test_rate_at_threshold_is_not_an_outlier(run):
    # Q1 is 2 and Q3 is 4, so the upper outlier threshold is 10.
    rates_by_tract = {
        "on": ["1", "2", "3", "4", "10"],
        "over": ["1", "2", "3", "4", "10.001"],
        "few": ["1", "1", "1", "99"],
    }
    rows = [
        {"censusTract": tract, "basicBuildingRate": Decimal(rate)}
        for tract, tract_rates in rates_by_tract.items()
        for rate in tract_rates
    ]
    assert_rows(
        run(rates.tract_rate_outliers, *rows),
        [(10, "over", "AE", Decimal("10.001"), 5, 2.0, 4.0)],
    )


def test_manifests_conflict_when_urls_or_same_algorithm_checksums_differ(run):
    def make_manifest(*entries):
        fields = ("name", "url", "checksum", "checksum_algorithm")
        return json.dumps([dict(zip(fields, entry)) for entry in entries])

    first = make_manifest(
        ("sums", "u", "aa"),
        ("urls", "u"),
        ("urls", "v"),
        ("fine", "u", "aa"),
        ("fine", "u", "bb", "md5"),
    )
    second = make_manifest(
        ("sums", "u", "bb", "SHA256"), ("fine", "u", "AA"), ("fine", "u", "")
    )
    manifests = [{"manifest_id": 1, "body": first}, {"manifest_id": 2, "body": second}]
    conflicts = run(landing.manifest_conflicts, manifests=manifests)
    assert_rows(conflicts, [("sums", 2, 2, 1, True), ("urls", 2, 1, 2, False)])


def test_each_update_is_compared_with_previous_version(run):
    first_update = update(1, id=1, policyCost=1100, reportedCity="")
    update_rows = [
        first_update,
        first_update,
        update(2, id=1, policyCost=1100),
        update(3, id=1, withdrawn=True),
        update(4, id=1),
    ]
    expected = [
        (date(2026, 4, 1), "policyCost", 0, 0, 1),
        (date(2026, 4, 1), "reportedCity", 1, 0, 0),
        (date(2026, 4, 2), "reportedCity", 0, 1, 0),
    ]
    assert_rows(
        run(updates.revised_field_counts, {}, policy_updates=update_rows), expected
    )


def test_only_net_effect_of_corrections_is_restated(run):
    rows = [
        make_year_overrides(0, 100),
        make_year_overrides(1, 110),
        make_year_overrides(2, 120),
        make_year_overrides(3, 130),
    ]
    offsetting_updates = [
        update(3, id=4, withdrawn=True),
        update(4, id=4, **make_year_overrides(3, 130)),
    ]
    update_rows = [
        update(1, id=2, **make_year_overrides(1, 150)),
        update(2, id=3, **make_year_overrides(4, 120)),
        *offsetting_updates,
    ]
    expected = [
        (1, 2, "FL", 1, "revised", 100, 110, 0.1, 100, 150, 0.5),
        (1, 3, "FL", 2, "removed", 100, 120, 0.2, None, None, None),
        (1, 3, "FL", 4, "added", None, None, None, 100, 120, 0.2),
    ]
    assert_rows(
        run(updates.restate_cost_changes, *rows, policy_updates=update_rows), expected
    )


def test_pairs_are_recovered_only_for_years_after_tract_is_redrawn(run):
    new_tract_term = make_term(2023, censusTract="12000000002", policyCost=1500)
    pairs = run(
        changes.recover_redrawn_pairs, make_term(2021), make_term(2022), new_tract_term
    )
    assert_rows(pairs, [(1, 3, "FL", TRACT, "12000000002", 2, 1000, 1500, 0.5)])


def test_decomposition_reports_price_increase_when_mean_cost_falls(run):
    decomposition = run(
        changes.cost_change_decomposition,
        *make_policy_histories(stays={0: 100, 1: 120}, leaves={0: 300}, enters={1: 80})
    )
    assert_rows(
        decomposition.filter("policy_year = 1"),
        [("FL", 1, 1, 1, 1, 200.0, 100.0, 20.0, -100.0, -20.0)],
    )


def test_increase_below_threshold_ends_streak_and_missing_year_ends_tracking(run):
    rows = make_policy_histories(
        climbs={0: 100, 1: 115, 2: 150},
        pauses={0: 100, 1: 114, 2: 200},
        gap={0: 100, 2: 200},
    )
    assert_rows(
        run(changes.steep_increase_streaks, *rows),
        [("FL", 1, 2, 1, 0.5, 0.15), ("FL", 2, 2, 1, 0.5, 0.5)],
    )


def test_policy_history_is_linked_across_tract_change_and_inception_reset(run):
    new_tract = {"censusTract": "01000000002"}
    new_inception = new_tract | {"originalNBDate": date(2024, 6, 1)}
    unrelated_term = make_term(2022, censusTract="12000000003", reportedZipCode="00002")
    rows = [
        make_term(2024, **new_inception),
        make_term(2023, **new_tract),
        make_term(2022),
        make_term(2020),
        unrelated_term,
    ]
    histories = run(records.link_policy_histories, *rows).groupBy(
        "history_id", "term_count", "first_effective"
    )
    assert_rows(
        histories.count(), [(1, 4, date(2020, 6, 1), 4), (5, 1, date(2022, 6, 1), 1)]
    )
    change_date = date(2023, 6, 1)
    assert_rows(
        run(records.tract_crosswalk, *rows),
        [("12000000001", "01000000002", 1, change_date, change_date, 1.0)],
    )


def test_earned_cost_stops_accruing_at_cancellation(run):
    earned = run(
        records.earned_cost_by_year,
        make_term(2021, policyCost=730, cancellationDate=date(2022, 1, 11)),
    )
    assert_rows(
        earned,
        [
            ("FL", 2021, 1, 214 / 365, 428.0, 730.0),
            ("FL", 2022, 1, 10 / 365, 20.0, 730.0),
        ],
    )


def test_correction_reassigns_rate_to_new_zone(run):
    correction = update(1, id=1, ratedFloodZone="X")
    history = run(
        updates.zone_rates_by_release,
        {},
        {"basicBuildingRate": Decimal(3)},
        policy_updates=[correction],
    )
    expected = [
        ("AE", None, 2, 2.0),
        ("AE", date(2026, 4, 1), 1, 3.0),
        ("X", date(2026, 4, 1), 1, 1.0),
    ]
    assert_rows(history.select(history.columns[:4]), expected)


def test_html_table_schema_is_inferred_before_labels_are_stripped(run):
    html = """<table><tr><th rowspan=2>Id<th colspan=2>Rate<tr><th>Basic<th>Extra
        <tr><td><b>Type</b> 5<td>1,200<td>1<tr><td>Name Name x<td>007<td>N/A</table>"""
    cells = run(
        pages.convert_html_tables, html_pages=[{"source": "a.html", "html": html}]
    )
    expected = [
        *(("Id_Id", text, None, None) for text in ("5", "Name x")),
        *(("Rate_Basic", None, number, None) for number in (1200, 7)),
        *(("Rate_Extra", None, None, number) for number in (1.0, None)),
    ]
    assert_rows(
        cells.select("header", "string_value", "bigint_value", "double_value"), expected
    )


def test_convert_pages_strips_custom_labels(spark, tmp_path):
    page = {
        "source": "a.html",
        "html": "<table><tr><td>Type of wall<td>Cost ($) high</table>",
    }
    html_pages = read_table(
        spark, write_tables(tmp_path, html_pages=[page]), "html_pages"
    )
    convert_pages(html_pages, str(tmp_path), labels=["Cost ($)"])
    assert (tmp_path / "a.csv").read_text() == "0,1\nType of wall,high\n"
