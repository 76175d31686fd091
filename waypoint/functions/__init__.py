"""Column expressions: time parsing, file-name dates and great-circle distance."""

from waypoint.functions.geo import great_circle, nan_to_null, register_distance_function
from waypoint.functions.names import file_date, is_json_file
from waypoint.functions.times import iso_is_valid, iso_to_utc, utc_date

__all__ = [
    "great_circle", "nan_to_null", "register_distance_function",
    "file_date", "is_json_file", "iso_is_valid", "iso_to_utc", "utc_date",
]
