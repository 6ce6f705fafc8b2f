"""Daily chain jobs against their plain-SQL statements in DuckDB (sf0.01)."""

import pytest

from tests.conftest import assert_same
from trailmark.plans import reference_sql as R
from trailmark.plans import warehouse as W

CASES = [
    ("wash_app_log", R.WASH_APP_LOG),
    ("wash_rejects", R.WASH_REJECTS),
    ("split_sessions", R.SPLIT_SESSIONS),
    ("build_geo_dictionary", R.BUILD_GEO_DICTIONARY),
    ("enrich_location", R.ENRICH_LOCATION),
    ("locate_by_ip", R.LOCATE_BY_IP),
    ("best_device_account", R.BEST_DEVICE_ACCOUNT),
    ("resolve_identity", R.RESOLVE_IDENTITY),
    ("identity_rejects", R.IDENTITY_REJECTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    assert_same(getattr(W, name)(spark, root), duck, sql)
