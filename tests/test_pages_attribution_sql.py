"""Page-journey and attribution jobs against their SQL statements (sf0.01)."""

import pytest

from tests.conftest import assert_same, run_job
from trailmark.plans import reference_sql as R
from trailmark.plans import warehouse as W

CASES = [
    ("page_forest", R.PAGE_FOREST),
    ("page_view_wide", R.PAGE_VIEW_WIDE),
    ("attribute_conversions", R.ATTRIBUTE_CONVERSIONS),
    ("attribute_conversions_range", R.ATTRIBUTE_CONVERSIONS_RANGE),
    ("conversion_paths", R.CONVERSION_PATHS),
    ("attribution_credit_totals", R.ATTRIBUTION_CREDIT_TOTALS),
    ("path_length_distribution", R.PATH_LENGTH_DISTRIBUTION),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    result = run_job(W, name, spark, root)
    assert not result.isEmpty()
    assert_same(result, duck, sql)
