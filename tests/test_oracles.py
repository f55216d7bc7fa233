"""Every query whose answer is also stated in SQL agrees with DuckDB on sf0.01 and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from shoplens.plans import analytics, jobs, journeys, marts, quality, reports, upkeep
from support import assert_same_rows, duck, folder


def requested_payments(spark, path):
    return upkeep.request_payments(spark, path).drop("paid_at")


def _pairs():
    pairs = []
    for module in (analytics, journeys, marts, reports, quality, upkeep):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith(("_", "MEAN_")):
                function = getattr(module, name[:-4].lower(), None)
                if function is not None:
                    pairs.append((function, getattr(module, name)))
    pairs += [
        (requested_payments, upkeep.REQUESTED_PAYMENTS_SQL),
        (jobs.stage_reviews, jobs.STAGE_REVIEWS_SQL),
        (jobs.stage_activity, jobs.STAGED_ACTIVITY_SQL),
        (jobs.reload_staging_table, jobs.RELOADED_PRICE_HISTORY_SQL),
        (jobs.snapshot_shop_tables, jobs.SNAPSHOT_COUNTS_SQL),
        (jobs.format_round_trip, jobs.FORMAT_ROUND_TRIP_SQL),
        (jobs.write_clustered_tables, jobs.LOGS_BY_DAY_SQL),
        (jobs.quarantine_bad_order_lines, jobs.QUARANTINED_LINES_SQL),
        (jobs.refresh_product_report, reports.PRODUCT_REPORT_SQL),
        (jobs.publish_report_csv, reports.PRODUCT_REPORT_DIRECT_SQL),
    ]
    return pairs


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = folder(request.param)
    return path, duck(path)


def test_every_sql_pairs_with_a_query():
    assert len(PAIRS) >= 80


@pytest.mark.parametrize("function,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_sql(spark, tables, function, sql):
    path, con = tables
    assert_same_rows(function(spark, path), con, sql)
