"""Late-event filtering and watermarks for the event-time jobs.

Lateness is measured against each row's own log date, not processing time or the latest event time
seen. The accepted rows therefore do not depend on micro-batch boundaries, and a device whose clock
is a year ahead cannot close the windows for all users. These jobs require the log in date order.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, to_date

MAX_DAYS_LATE = 2


def filter_on_time_events(log: DataFrame) -> DataFrame:
    """Keep events that occurred on their log date or up to :data:`MAX_DAYS_LATE` days before."""
    return log.filter(
        datediff("date", to_date("event.datetime")).between(0, MAX_DAYS_LATE)
    )


def compute_watermark(max_log_date: date) -> datetime:
    """Return the earliest event time still accepted once the log has reached ``max_log_date``."""
    return datetime.combine(max_log_date - timedelta(days=MAX_DAYS_LATE), time())
