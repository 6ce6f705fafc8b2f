"""Campaign credit for orders and the funnel by channel."""

import duckdb
import pytest

from tests.conftest import TABLES, assert_same, data_dir
from trailmark.operators.attribution import FIRST_TOUCH, LAST_TOUCH, LINEAR, TIME_DECAY
from trailmark.plans import campaigns, reference_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["campaign_order_credit", "session_funnel_by_channel"])
def test_matches_sql(spark, name, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(tables)}/{t}.parquet')")
    assert_same(getattr(campaigns, name)(spark, data_dir(tables)), con, getattr(reference_sql, name.upper()))


def test_credit_of_clicks(spark):
    """Made-up clicks: equal times, an id with a colon, clicks without an id or without an order."""
    ad, promo = lambda i: ("adClick", {"adId": i}), lambda i: ("promotionClick", {"promotionId": i})
    order = ("submitOrder", None)
    rows = [(1, 5, *order), (1, 5, *promo("a:b")), (1, 5, *ad("z")), (1, 6, *order),  # the second order has no clicks
            (1, 7, *ad("z")), (1, 7, *ad("z")), (1, 8, *ad(None)), (1, 8, "adClick", None), (1, 9, *order),
            (1, 10, *ad("lost")), (2, 1, *ad("lost")), (2, 2, "adShow", {"adId": "z"})]
    events = spark.createDataFrame(rows, "guid long, ts long, event_id string, properties map<string, string>")
    got = {(r.attr_alg, r.kind, r.id): (round(r.credit, 6), r.touches, r.orders) for r in campaigns.credit_clicks(events).collect()}
    assert got == {
        (FIRST_TOUCH, "ad", "z"): (200, 2, 2), (LAST_TOUCH, "promotion", "a:b"): (100, 1, 1), (LAST_TOUCH, "ad", "z"): (100, 1, 1),
        (LINEAR, "ad", "z"): (150, 3, 2), (LINEAR, "promotion", "a:b"): (50, 1, 1),
        (TIME_DECAY, "ad", "z"): (133.333333, 3, 2), (TIME_DECAY, "promotion", "a:b"): (66.666667, 1, 1)}
