"""Lifecycle check: a vehicle's history must start with register and end with deregister."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bad_start(first_event: Column | str) -> Column:
    """TRUE unless the first event is exactly 'register'."""
    c = F.col(first_event) if isinstance(first_event, str) else first_event
    return ~c.eqNullSafe(F.lit("register"))


def bad_end(last_event: Column | str) -> Column:
    """TRUE unless the last event is exactly 'deregister'."""
    c = F.col(last_event) if isinstance(last_event, str) else last_event
    return ~c.eqNullSafe(F.lit("deregister"))


def rejection_reason(first_event: Column | str, last_event: Column | str) -> Column:
    """'bad_start', 'bad_end', 'bad_both', or NULL for a valid lifecycle."""
    s, e = bad_start(first_event), bad_end(last_event)
    return (F.when(s & e, F.lit("bad_both")).when(s, F.lit("bad_start"))
            .when(e, F.lit("bad_end")))
