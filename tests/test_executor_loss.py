"""Jobs that sample, salt, number rows or iterate must return the same rows when lost shuffle output is recomputed."""

import threading
from contextlib import contextmanager

import pytest

from millbook import catalog
from tests.support import assert_same_table, run_sql, settings, read_sql

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark):
    """Simulate repeated loss of the worker holding all shuffle output, at exponentially increasing intervals."""
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def simulate_worker_loss():
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            scheduler.workerRemoved("worker", host, "made up for the test")
            interval_seconds *= 1.5

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "shipment_listing",
            "stock_running_balance",
            "storage_costs",
            "task_subtree_hours",
            "targets_monthly_load",
        ),
        *("item_high_water_load", "new_lots_load", "order_promising"),
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, messy, name):
    with settings(spark, FORCE_SHUFFLE_CONF), losing_shuffle_output(spark):
        result = catalog.queries()[name](spark, messy).toArrow()
    assert_same_table(result, run_sql(read_sql(name), messy))
