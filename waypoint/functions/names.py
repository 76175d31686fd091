"""Event file names: `YYYY-MM-DD-h-m-s-events.json`, clock fields not zero-padded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_file(name: Column | str) -> Column:
    """TRUE when the name ends in `.json`, compared case-sensitively (`.JSON`, `.tmp` fail)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(name.endswith(".json"), F.lit(False))


def file_date(name: Column | str) -> Column:
    """The date in the first ten characters of a file name, NULL if they are not a date."""
    name = F.col(name) if isinstance(name, str) else name
    head = F.substring(name, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
