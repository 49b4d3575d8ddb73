"""Run health checks on a store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from watchmill.operators import health_checks
from watchmill.operators.health_checks import DEFAULT_LIMITS, Limits
from watchmill.sources import catalog
from watchmill.sources.store import Store
from watchmill.toolkit.session import run_concurrently

logger = logging.getLogger(__name__)


def check_health(
    store: Store,
    run_log_df: DataFrame | None,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the health report and table row counts, and return the report.

    The pass, warning and failure counts are written to the application log.
    """
    checks_df = health_checks.build_report(store.read, run_log_df, now, limits)
    row_counts_df = store.row_counts(catalog.COUNTED_TABLES)
    report_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace("health_report", checks_df),
        lambda: store.replace("table_sizes", row_counts_df),
    )
    logger.info(
        "health of %s: %s",
        store.root,
        health_checks.summarize_report(report_df).first().asDict(),
    )
    return report_df
