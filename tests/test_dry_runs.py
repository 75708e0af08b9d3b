"""Tests for dry runs of many proposals on one batch, and of proposals with invalid runs."""

from __future__ import annotations

from datetime import date

import pytest

from auditloom.operators import trials
from auditloom.operators.relational import create_local_df
from auditloom.sources import tables
from tests.builders import make_df, records, run, values

NO_MFA = "mfa_enabled = 'No'"
OVERDUE = "dr_test_date_dt < Assessment_Date"


def counts(spark, candidates, staged, runs, **options) -> list[tuple[int, int]]:
    """Return the total and matched record counts for each (run_id, expression), in input order."""
    indexed_candidates = ((n, *candidate) for n, candidate in enumerate(candidates))
    result_df = trials.dry_run(
        create_local_df(
            spark, indexed_candidates, "id int, run_id string, expression string"
        ),
        make_df(spark, tables.AUDIT_RECORDS, *staged),
        make_df(spark, tables.VALIDATION_RUNS, *runs),
        **options,
    )
    return [
        row[1:] for row in values(result_df, "id", "total_records", "matched_count")
    ]


def test_records_are_parsed_once_regardless_of_proposal_and_run_count(
    spark, monkeypatch
):
    parsed_counts = []
    original_with_dates = trials.with_dates

    def spy_with_dates(df, layout):
        parsed_counts.append(df.count())
        return original_with_dates(df, layout)

    monkeypatch.setattr(trials, "with_dates", spy_with_dates)
    staged = records(*(dict(privileged_access_count=str(n)) for n in range(20)))
    runs = [run(f"r{n}", hours=24 * n) for n in range(12)]
    candidates = [(f"r{n}", f"privileged_access_count < {n}") for n in range(12)]
    assert counts(spark, candidates, staged, runs) == [(20, n) for n in range(12)]
    assert parsed_counts == [20]


@pytest.mark.parametrize("per_pass", [2, 250])
def test_proposals_use_run_date_settings_and_invalid_ones_match_nothing(
    spark, per_pass
):
    ambiguous_date = dict(dr_test_date="02-09-2026")
    staged = records(
        ambiguous_date | dict(mfa_enabled="No"), ambiguous_date | dict(mfa_enabled=None)
    )
    staged += [staged[0], *records(dict(batch_id=None, mfa_enabled="No"))]
    runs = [
        run("august"),
        run("october", assessment_date=date(2026, 10, 1)),
        run("month first", dayfirst=None),
        run("no date", run_timestamp=None),
        run("no batch", None),
        run("twice", "empty"),
        run("twice"),
    ]
    expected = {
        ("august", OVERDUE): [(3, 0)],
        ("october", OVERDUE): [(3, 3)],
        ("month first", OVERDUE): [(3, 3)],
        ("august", NO_MFA): [(3, 2)],
        ("october", NO_MFA): [(3, 2)],
        ("august", "FALSE"): [(3, 0)],
        ("august", "raise_error('executed')"): [(3, 0)],
        ("august", None): [(3, 0)],
        ("no date", NO_MFA): [(3, 0)],
        ("no batch", NO_MFA): [(0, 0)],
        ("unknown", NO_MFA): [(0, 0)],
        (None, NO_MFA): [(0, 0)],
        ("twice", NO_MFA): [(0, 0), (3, 2)],
    }
    actual = counts(spark, expected, staged, runs, per_pass=per_pass)
    assert actual == [row for rows in expected.values() for row in rows]


def test_empty_proposals_return_no_rows(spark):
    assert counts(spark, [], records({}), [run()]) == []
