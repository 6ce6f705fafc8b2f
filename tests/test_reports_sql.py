"""Report, log-line and side-table jobs against their SQL statements."""

import pytest

from tests.conftest import assert_same, run_job
from trailmark.plans import logs as L
from trailmark.plans import reference_sql as R
from trailmark.plans import reports as P
from trailmark.plans import warehouse as W

CASES = [
    (W, "build_session_ends"), (W, "build_daily_users"), (W, "update_device_bindings"),
    (W, "assign_temp_ids"), (P, "geo_traffic_daily"), (P, "geohash_cell_traffic"),
    (P, "hourly_traffic"), (P, "late_arrival_report"), (P, "duplicate_event_report"),
    (P, "data_quality_profile"), (P, "campaign_click_through"), (P, "channel_acquisition"),
    (P, "device_mix_daily"), (P, "daily_active_summary"), (P, "user_activity_summary"),
    (P, "session_stats"), (P, "daily_session_summary"), (P, "page_traffic_daily"),
    (P, "top_pages_daily"), (P, "referrer_mix_daily"), (P, "page_transitions"),
    (P, "entry_page_bounce"), (P, "product_funnel"), (P, "user_retention"),
    (P, "new_user_first_touch"), (L, "line_count_report"), (L, "daily_line_total"),
    (L, "daily_line_total_by_type"), (L, "line_count_reconcile"), (L, "ingest_log_lines"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, duck, module, name):
    assert_same(run_job(module, name, spark, root), duck, getattr(R, name.upper()))
