"""Test that every plan with a reference SQL statement returns the same rows as that statement."""

import pytest

from lectern.plans import sql
from lectern.plans.catalog import standard_plans
from tests.support import assert_same_rows, get_executed_plan, run_sql

STATEMENTS = sql.statements()


@pytest.mark.parametrize("site", ["small_site", "odd_site"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_plan_matches_reference_sql(spark, request, name, site):
    export_dir = request.getfixturevalue(site)
    result_df = standard_plans()[name](spark, export_dir)
    expected = run_sql(export_dir, STATEMENTS[name])
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows or site == "small_site"
    assert_same_rows(result_df, expected_rows)
    physical_plan = get_executed_plan(result_df)
    assert not any(
        operator in physical_plan
        for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
