"""Run requests and the day windows they ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def strict_date(text: Column | str) -> Column:
    """An exact `YYYY-MM-DD` text as a DATE (no blanks, real calendar day), else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def reload_days(requests: DataFrame) -> DataFrame:
    """One row per (run_id, day) for reload requests with valid, ordered dates."""
    lo, hi = strict_date("reload_from"), strict_date("reload_to")
    valid = requests.where((F.col("pipeline_mode") == "reload") & lo.isNotNull()
                           & hi.isNotNull() & (lo <= hi))
    return valid.select("run_id", F.explode(F.sequence(lo, hi)).alias("day"))
