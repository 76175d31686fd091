"""Great-circle distance by the spherical law of cosines, as a column expression.

One degree of central angle is 60 nautical-mile minutes of 1.1515 statute miles, so
69.09 miles; kilometres multiply miles by 1.609344 and nautical miles by 0.8684.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MINUTES_PER_DEGREE = 60
MILES_PER_MINUTE = 1.1515
# Unit codes of the distance routine and the factor each applies to miles.
UNIT_FACTORS = {"K": 1.609344, "N": 0.8684}


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def central_angle_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Central angle in degrees; identical points give exactly 0 and NULL/NaN give NULL."""
    lat1, lon1, lat2, lon2 = (nan_to_null(c) for c in (lat1, lon1, lat2, lon2))
    cosine = (F.sin(F.radians(lat1)) * F.sin(F.radians(lat2))
              + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.cos(F.radians(lon1 - lon2)))
    clamped = (F.when(cosine > 1, F.lit(1.0)).when(cosine < -1, F.lit(-1.0)).otherwise(cosine))
    angle = F.degrees(F.acos(clamped))
    return F.when((lat1 == lat2) & (lon1 == lon2), F.lit(0.0)).otherwise(angle)


def great_circle(lat1, lon1, lat2, lon2, unit: Column | str | None = "K") -> Column:
    """Distance between two points given in degrees.

    `unit` is a literal code or a column: 'K' kilometres, 'N' nautical miles, anything else
    (lower case and NULL included) statute miles.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)]
    miles = central_angle_degrees(*cols) * F.lit(MINUTES_PER_DEGREE) * F.lit(MILES_PER_MINUTE)
    code = unit if isinstance(unit, Column) else F.lit(unit)
    factor = F.when(code == "K", F.lit(UNIT_FACTORS["K"])).when(code == "N", F.lit(UNIT_FACTORS["N"]))
    return F.when(factor.isNotNull(), miles * factor).otherwise(miles)


def register_distance_function(spark: SparkSession, name: str = "calculate_distance") -> None:
    """Make `name(lat1, lon1, lat2, lon2, unit)` callable from SQL as a temporary SQL function.

    The body is an ordinary SQL expression, so it is inlined and code-generated like any
    built-in; no Python runs per row.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, unit STRING)
        RETURNS DOUBLE
        RETURN
          CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN NULL
               WHEN isnan(lat1) OR isnan(lon1) OR isnan(lat2) OR isnan(lon2) THEN NULL
               WHEN lat1 = lat2 AND lon1 = lon2 THEN 0.0D
               ELSE degrees(acos(greatest(-1.0D, least(1.0D,
                      sin(radians(lat1)) * sin(radians(lat2))
                      + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2))))))
                    * {MINUTES_PER_DEGREE}D * {MILES_PER_MINUTE!r}D
                    * CASE unit WHEN 'K' THEN {UNIT_FACTORS['K']!r}D WHEN 'N' THEN {UNIT_FACTORS['N']!r}D
                                ELSE 1.0D END
          END
    """)
