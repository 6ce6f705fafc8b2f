"""The daily chain, page analysis and attribution on tables with NULLs,
repeated rows and repeated keys, against their SQL statements."""

import os

import duckdb
import pytest

from tests.conftest import TABLES, assert_same, run_job
from trailmark.plans import logs as L
from trailmark.plans import reference_sql as R
from trailmark.plans import reports as P
from trailmark.plans import warehouse as W

CASES = [
    (W, "wash_app_log"), (W, "wash_rejects"), (W, "split_sessions"), (W, "enrich_location"),
    (W, "resolve_identity"), (W, "identity_rejects"), (W, "page_view_wide"),
    (W, "attribute_conversions"), (W, "conversion_paths"), (W, "update_device_bindings"),
    (P, "session_stats"), (P, "user_retention"), (L, "ingest_log_lines"),
    (L, "line_count_reconcile"),
]


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_odd_rows_match_sql(spark, odd_root, odd_duck, module, name):
    assert_same(run_job(module, name, spark, odd_root), odd_duck, getattr(R, name.upper()))
