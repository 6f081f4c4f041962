"""Models for planning, freight and inspection.

Each query trains on the rows before a cutoff date and scores the rows after it, so predictions can be compared with
actual outcomes.
"""

import datetime as dt

from millbook.functions.dates import first_of_month

HELD_OUT_MONTHS = 3


def default_cutoff(run_date: dt.date) -> dt.date:
    """Return the cutoff date that holds out the last three complete months."""
    return first_of_month(run_date, -HELD_OUT_MONTHS)
