"""trailmark: clickstream warehouse jobs expressed as Spark DataFrame plans.

The package turns a shopping app's raw event log into cleaned, sessionised,
located and user-identified daily tables, and builds page-journey,
attribution, traffic and log-monitoring reports on top of them.  Every
operator is a ``DataFrame -> DataFrame`` function so the same code runs in
batch jobs and, where it is row-wise, in Structured Streaming queries.
"""

from trailmark.session import build_session, checkpoint_root, warehouse_root

__all__ = ["build_session", "checkpoint_root", "warehouse_root"]
