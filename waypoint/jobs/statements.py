"""Plain-SQL statements of what the event jobs return, for checking them with DuckDB.

They read the stored tables as views named like the tables and spell out the same rules
without any of the distributed machinery: window functions over whole vehicles and a
direct interval join. Table order is the scan order (`row_number() OVER ()` with DuckDB's
default insertion-order preservation).
"""

# Usable vehicle rows: `on` exactly 'vehicle', an id, and ISO-8601 `at` as a UTC instant.
VEHICLE_ROWS_SQL = r"""
vehicle_rows AS (
  SELECT * FROM (
  SELECT data.id AS vehicle_id, event, organization_id, source_file,
         row_number() OVER () AS pos,
         CASE WHEN isnan(data.location.lat) THEN NULL ELSE data.location.lat END AS latitude,
         CASE WHEN isnan(data.location.lng) THEN NULL ELSE data.location.lng END AS longitude,
         CAST(try_cast(CASE WHEN regexp_matches("at", 'Z$|[+-]\d{2}:\d{2}$') THEN "at"
                            ELSE "at" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS event_at
  FROM vehicle_feed
  WHERE "on" = 'vehicle' AND data.id IS NOT NULL
    AND regexp_matches("at", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
  ) WHERE event_at IS NOT NULL
)"""

# The stored period dimension with every period event upserted (latest event per id wins).
PERIODS_SQL = r"""
period_events AS (
  SELECT data.id AS operating_period_id, organization_id,
         CAST(try_cast("at" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(try_cast(data.start AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS started_at,
         CAST(try_cast(data.finish AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ended_at,
         row_number() OVER () AS pos
  FROM period_feed
  WHERE "on" = 'operating_period' AND data.id IS NOT NULL
), period_batch AS (
  SELECT * EXCLUDE (pos, w) FROM (
    SELECT *, row_number() OVER (PARTITION BY operating_period_id
                                 ORDER BY created_at DESC NULLS LAST, pos DESC) AS w
    FROM period_events) WHERE w = 1
), periods AS (
  SELECT operating_period_id, organization_id, created_at, started_at, ended_at FROM period_batch
  UNION ALL
  SELECT operating_period_id, organization_id, created_at, started_at, ended_at
  FROM dim_operating_periods
  WHERE operating_period_id NOT IN (SELECT operating_period_id FROM period_batch)
)"""

TAGGED_SQL = r"""
tagged AS (
  SELECT v.*, (SELECT min(p.operating_period_id) FROM periods p
               WHERE p.started_at <= v.event_at AND v.event_at <= p.ended_at)
           AS operating_period_id
  FROM source_rows v
)"""

# Rank, lifecycle verdict and flags over one set of rows named `tagged`.
FLAGGED_SQL = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, source_file, pos) AS rank,
         count(*) OVER (PARTITION BY vehicle_id) AS n
  FROM tagged
), verdict AS (
  SELECT vehicle_id,
         max(CASE WHEN rank = 1 THEN event END) AS first_event,
         max(CASE WHEN rank = n THEN event END) AS last_event
  FROM ranked GROUP BY vehicle_id
), kept AS (
  SELECT r.* FROM ranked r JOIN verdict v USING (vehicle_id)
  WHERE v.first_event IS NOT DISTINCT FROM 'register'
    AND v.last_event IS NOT DISTINCT FROM 'deregister'
), flagged AS (
  SELECT *,
    event = 'update' AND operating_period_id IS NOT NULL AND row_number() OVER (
      PARTITION BY vehicle_id, operating_period_id, event = 'update'
      ORDER BY event_at, source_file, pos) = 1 AS is_first_op_update,
    event = 'update' AND operating_period_id IS NOT NULL AND row_number() OVER (
      PARTITION BY vehicle_id, operating_period_id, event = 'update'
      ORDER BY event_at DESC, source_file DESC, pos DESC) = 1 AS is_last_op_update
  FROM kept
)"""

VEHICLE_PERIOD_DISPLACEMENT_SQL = f"""
WITH {VEHICLE_ROWS_SQL.strip()},
source_rows AS (SELECT * FROM vehicle_rows WHERE source_file LIKE '%.json'),
{PERIODS_SQL.strip()},
{TAGGED_SQL.strip()},
{FLAGGED_SQL.strip()},
firsts AS (SELECT * FROM flagged WHERE is_first_op_update),
lasts AS (SELECT * FROM flagged WHERE is_last_op_update)
SELECT f.vehicle_id, f.operating_period_id,
       f.event_at AS first_op_update_at, f.latitude AS first_op_update_latitude,
       f.longitude AS first_op_update_longitude,
       l.event_at AS last_op_update_at, l.latitude AS last_op_update_latitude,
       l.longitude AS last_op_update_longitude,
       CASE WHEN f.latitude IS NULL OR f.longitude IS NULL OR l.latitude IS NULL
                 OR l.longitude IS NULL THEN NULL
            WHEN f.latitude = l.latitude AND f.longitude = l.longitude THEN 0.0
            ELSE degrees(acos(greatest(-1.0, least(1.0,
                   sin(radians(f.latitude)) * sin(radians(l.latitude))
                   + cos(radians(f.latitude)) * cos(radians(l.latitude))
                     * cos(radians(f.longitude - l.longitude)))))) * 60 * 1.1515 * 1.609344
       END AS distance_km
FROM firsts f JOIN lasts l USING (vehicle_id, operating_period_id)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _km_sql(lat1: str, lon1: str, lat2: str, lon2: str, per_mile: str = "1.609344") -> str:
    """The distance routine in SQL: NULL-safe, exact 0 for identical points, clamped cosine."""
    return f"""(CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL
                     OR isnan({lat1}) OR isnan({lon1}) OR isnan({lat2}) OR isnan({lon2}) THEN NULL
                WHEN {lat1} = {lat2} AND {lon1} = {lon2} THEN 0.0
                ELSE degrees(acos(greatest(-1.0, least(1.0,
                       sin(radians({lat1})) * sin(radians({lat2}))
                       + cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon1} - {lon2}))))))
                     * 60 * 1.1515 * {per_mile} END)"""


# Rank and lifecycle verdict over all usable vehicle rows.
VERDICT_SQL = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, source_file, pos) AS rank,
         count(*) OVER (PARTITION BY vehicle_id) AS n
  FROM vehicle_rows
), verdict AS (
  SELECT vehicle_id,
         max(CASE WHEN rank = 1 THEN event END) AS first_event,
         max(CASE WHEN rank = n THEN event END) AS last_event,
         count(CASE WHEN rank = 1 THEN 1 END) AS firsts
  FROM ranked GROUP BY vehicle_id
), verdicts AS (
  SELECT *, first_event IS DISTINCT FROM 'register' AS bad_start,
         last_event IS DISTINCT FROM 'deregister' AS bad_end FROM verdict
)"""

EVENT_SEQUENCE_SQL = _with(VEHICLE_ROWS_SQL) + """
SELECT vehicle_id, event, event_at, source_file,
       CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, source_file, pos) AS INT)
         AS rank
FROM vehicle_rows"""

LIFECYCLE_VIOLATIONS_SQL = _with(VEHICLE_ROWS_SQL, VERDICT_SQL) + """
SELECT vehicle_id, first_event, last_event, bad_start, bad_end FROM verdicts
WHERE bad_start OR bad_end"""

LIFECYCLE_FILTER_SQL = _with(VEHICLE_ROWS_SQL, VERDICT_SQL) + """
SELECT r.vehicle_id, r.event, r.event_at, r.latitude, r.longitude
FROM vehicle_rows r JOIN verdicts j USING (vehicle_id) WHERE NOT (j.bad_start OR j.bad_end)"""

REJECTED_VEHICLE_EVENTS_SQL = _with(VEHICLE_ROWS_SQL, VERDICT_SQL) + """
SELECT r.vehicle_id, r.event, r.event_at,
       CASE WHEN j.bad_start AND j.bad_end THEN 'bad_both' WHEN j.bad_start THEN 'bad_start'
            ELSE 'bad_end' END AS reason
FROM vehicle_rows r JOIN verdicts j USING (vehicle_id) WHERE j.bad_start OR j.bad_end"""

LAST_EVENT_PER_VEHICLE_SQL = _with(VEHICLE_ROWS_SQL) + """
SELECT vehicle_id, event, event_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id
                               ORDER BY event_at DESC, source_file DESC, pos DESC) AS r
  FROM vehicle_rows) WHERE r = 1"""

UPDATE_FLAGS_SQL = _with(VEHICLE_ROWS_SQL) + """
SELECT vehicle_id, event, event_at, source_file,
  coalesce(event = 'update' AND row_number() OVER (PARTITION BY vehicle_id, event = 'update'
           ORDER BY event_at, source_file, pos) = 1, false) AS is_first_update,
  coalesce(event = 'update' AND row_number() OVER (PARTITION BY vehicle_id, event = 'update'
           ORDER BY event_at DESC, source_file, pos) = 1, false) AS is_last_update
FROM vehicle_rows"""

ALL_ROWS_SQL = "source_rows AS (SELECT * FROM vehicle_rows)"
JSON_ROWS_SQL = "source_rows AS (SELECT * FROM vehicle_rows WHERE source_file LIKE '%.json')"

PERIOD_INTERVAL_JOIN_SQL = _with(VEHICLE_ROWS_SQL, ALL_ROWS_SQL, PERIODS_SQL, TAGGED_SQL) + """
SELECT vehicle_id, event, event_at, operating_period_id FROM tagged"""

PERIOD_UPDATE_FLAGS_SQL = _with(VEHICLE_ROWS_SQL, ALL_ROWS_SQL, PERIODS_SQL, TAGGED_SQL) + """
SELECT vehicle_id, event, event_at, source_file, operating_period_id,
  coalesce(event = 'update' AND operating_period_id IS NOT NULL AND row_number() OVER (
    PARTITION BY vehicle_id, operating_period_id, event = 'update'
    ORDER BY event_at, source_file, pos) = 1, false) AS is_first_op_update,
  coalesce(event = 'update' AND operating_period_id IS NOT NULL AND row_number() OVER (
    PARTITION BY vehicle_id, operating_period_id, event = 'update'
    ORDER BY event_at DESC, source_file, pos) = 1, false) AS is_last_op_update
FROM tagged"""

# Fact rows of the whole feed (JSON files only), with every flag.
FACT_SQL = r"""
fact AS (
  SELECT *,
    coalesce(event = 'update' AND row_number() OVER (PARTITION BY vehicle_id, event = 'update'
             ORDER BY event_at, source_file, pos) = 1, false) AS is_first_update,
    coalesce(event = 'update' AND row_number() OVER (PARTITION BY vehicle_id, event = 'update'
             ORDER BY event_at DESC, source_file DESC, pos DESC) = 1, false) AS is_last_update,
    coalesce(is_first_op_update, false) AS first_op,
    coalesce(is_last_op_update, false) AS last_op,
    CAST(event_at AS DATE) AS event_date
  FROM flagged
)"""

FACT_CTES = (VEHICLE_ROWS_SQL, JSON_ROWS_SQL, PERIODS_SQL, TAGGED_SQL, FLAGGED_SQL, FACT_SQL)

VEHICLES_FROM_BATCH_SQL = _with(*FACT_CTES, r"""
reg AS (SELECT vehicle_id, organization_id, event_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, rank) AS r
  FROM fact WHERE event = 'register') WHERE r = 1),
dereg AS (SELECT vehicle_id, max(event_at) AS event_at FROM fact WHERE event = 'deregister'
          GROUP BY vehicle_id),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
           ORDER BY event_at, rank) AS r FROM fact WHERE is_first_update) WHERE r = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
          ORDER BY event_at DESC, rank DESC) AS r FROM fact WHERE is_last_update) WHERE r = 1)""") + """
SELECT reg.vehicle_id, reg.organization_id, reg.event_at AS registered_at,
       dereg.event_at AS deregistered_at,
       firsts.event_at AS first_location_update_at, firsts.latitude AS first_location_latitude,
       firsts.longitude AS first_location_longitude,
       lasts.event_at AS last_location_update_at, lasts.latitude AS last_location_latitude,
       lasts.longitude AS last_location_longitude
FROM reg JOIN dereg USING (vehicle_id) JOIN firsts USING (vehicle_id) JOIN lasts USING (vehicle_id)"""

VEHICLES_PER_PERIOD_SQL = _with(*FACT_CTES) + """
SELECT operating_period_id, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE event = 'update') AS updates
FROM fact WHERE operating_period_id IS NOT NULL GROUP BY operating_period_id"""

PERIOD_COVERAGE_PER_DAY_SQL = _with(*FACT_CTES) + """
SELECT event_date, count(*) FILTER (WHERE operating_period_id IS NOT NULL) AS in_period,
       count(*) FILTER (WHERE operating_period_id IS NULL) AS outside
FROM fact GROUP BY event_date"""

CROSS_ORGANISATION_TAGS_SQL = _with(*FACT_CTES) + """
SELECT f.organization_id, p.organization_id AS period_organization_id, count(*) AS rows
FROM fact f JOIN periods p USING (operating_period_id)
WHERE f.organization_id IS DISTINCT FROM p.organization_id
GROUP BY f.organization_id, p.organization_id"""

BUILD_OPERATING_PERIODS_SQL = _with(PERIODS_SQL) + """
SELECT operating_period_id, organization_id, created_at, started_at, ended_at FROM periods"""

TIMESTAMP_AGREEMENT_CHECK_SQL = """
SELECT source_file, vehicle_id, "at", location_at FROM (
  SELECT source_file, data.id AS vehicle_id, "at", data.location."at" AS location_at
  FROM vehicle_feed)
WHERE location_at IS NOT NULL AND location_at IS DISTINCT FROM "at"
"""

PERIOD_EVENT_DOMAIN_CHECK_SQL = """
SELECT data.id AS period_id, event, "at" FROM period_feed
WHERE "on" = 'operating_period' AND event IS DISTINCT FROM 'create'
"""

VEHICLE_ROWS_WITH_PERIOD_BOUNDS_SQL = """
SELECT source_file, vehicle_id, "at", "start", finish FROM (
  SELECT source_file, "on", data.id AS vehicle_id, "at", data."start" AS "start",
         data.finish AS finish FROM vehicle_feed)
WHERE "on" = 'vehicle' AND ("start" IS NOT NULL OR finish IS NOT NULL)
"""

QUALITY_SUMMARY_SQL = """
WITH v AS (
  SELECT count(*) FILTER (WHERE data.location."at" IS NOT NULL
                          AND data.location."at" IS DISTINCT FROM "at") AS mismatches,
         count(*) FILTER (WHERE "on" = 'vehicle'
                          AND (data."start" IS NOT NULL OR data.finish IS NOT NULL)) AS bounds,
         count(*) FILTER (WHERE "on" IS NULL OR "on" NOT IN ('vehicle', 'operating_period'))
           AS ignored
  FROM vehicle_feed
), p AS (
  SELECT count(*) FILTER (WHERE "on" = 'operating_period'
                          AND event IS DISTINCT FROM 'create') AS non_create,
         count(*) FILTER (WHERE "on" IS NULL OR "on" NOT IN ('vehicle', 'operating_period'))
           AS ignored
  FROM period_feed
)
SELECT v.mismatches AS location_time_mismatches, p.non_create AS non_create_period_events,
       v.bounds AS vehicle_rows_with_bounds, v.ignored + p.ignored AS ignored_entity_rows,
       v.mismatches + p.non_create + v.bounds + v.ignored + p.ignored = 0 AS all_clean
FROM v, p
"""

ROUTE_BY_ENTITY_TYPE_SQL = """
SELECT "on", CASE WHEN "on" = 'vehicle' THEN 'vehicle'
                  WHEN "on" = 'operating_period' THEN 'operating_period' ELSE 'ignored' END AS route,
       count(*) AS rows
FROM (SELECT "on" FROM vehicle_feed UNION ALL SELECT "on" FROM period_feed) GROUP BY "on"
"""

ISO_VALID_SQL = r"""(regexp_matches("at", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
  AND try_cast(CASE WHEN regexp_matches("at", 'Z$|[+-]\d{2}:\d{2}$') THEN "at" ELSE "at" || 'Z' END
               AS TIMESTAMPTZ) IS NOT NULL)"""

REJECT_UNUSABLE_VEHICLE_ROWS_SQL = f"""
SELECT source_file, event, "at", vehicle_id,
       CASE WHEN vehicle_id IS NULL THEN 'null_id' ELSE 'bad_time' END AS reason
FROM (SELECT source_file, event, "at", "on", data.id AS vehicle_id FROM vehicle_feed)
WHERE "on" = 'vehicle' AND (vehicle_id IS NULL OR NOT coalesce({ISO_VALID_SQL}, false))
"""

JSON_FILE_FILTER_SQL = """
SELECT source_file, count(*) AS rows FROM vehicle_feed
WHERE source_file LIKE '%.json' GROUP BY source_file
"""

FILE_DATE_WINDOW_SCAN_SQL = r"""
SELECT source_file, event, "on", "at", data, organization_id FROM vehicle_feed
WHERE source_file LIKE '%.json'
  AND regexp_matches(substr(source_file, 1, 10), '^\d{4}-\d{2}-\d{2}$')
  AND try_cast(substr(source_file, 1, 10) AS DATE) BETWEEN DATE '2024-05-08' AND DATE '2024-05-09'
"""

UTC_DAY_SQL = r"""CAST(CAST(try_cast(CASE WHEN regexp_matches("at", 'Z$|[+-]\d{2}:\d{2}$') THEN "at"
  ELSE "at" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE)"""

RAW_DAY_SCAN_SQL = f"""
SELECT source_file, event, "on", "at", data, organization_id FROM vehicle_feed
WHERE {ISO_VALID_SQL} AND {UTC_DAY_SQL} = DATE '2024-05-10'
"""

LATE_ARRIVAL_REPORT_SQL = _with(VEHICLE_ROWS_SQL) + r"""
, dated AS (
  SELECT CAST(event_at AS DATE) AS event_date,
         CASE WHEN regexp_matches(substr(source_file, 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN try_cast(substr(source_file, 1, 10) AS DATE) END AS file_date
  FROM vehicle_rows)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE file_date > event_date) AS late_rows,
       CAST(coalesce(max(CASE WHEN file_date > event_date THEN file_date - event_date END), 0)
            AS INT) AS max_days_late
FROM dated WHERE file_date IS NOT NULL GROUP BY event_date"""

GREAT_CIRCLE_DISTANCE_SQL = f"""
SELECT vehicle_id,
  {_km_sql('first_location_latitude', 'first_location_longitude', 'last_location_latitude', 'last_location_longitude')} AS distance_km,
  {_km_sql('first_location_latitude', 'first_location_longitude', 'last_location_latitude', 'last_location_longitude', '1.0')} AS distance_mi,
  {_km_sql('first_location_latitude', 'first_location_longitude', 'last_location_latitude', 'last_location_longitude', '0.8684')} AS distance_nmi
FROM dim_vehicles
"""

DISTANCE_UNIT_CODES_SQL = f"""
SELECT vehicle_id, unit,
  {_km_sql('first_location_latitude', 'first_location_longitude', 'last_location_latitude', 'last_location_longitude',
           "CASE unit WHEN 'K' THEN 1.609344 WHEN 'N' THEN 0.8684 ELSE 1.0 END")} AS distance
FROM dim_vehicles, (SELECT unnest(['K', 'N', 'M', 'k', NULL]) AS unit)
"""

RECOMPUTE_MART_DISTANCES_SQL = f"""
SELECT vehicle_id, operating_period_id, km AS distance_km, distance_km AS stored_km,
       km - distance_km AS difference_km
FROM (SELECT *, {_km_sql('first_op_update_latitude', 'first_op_update_longitude', 'last_op_update_latitude', 'last_op_update_longitude')} AS km
      FROM mart_op_stats)
"""

HIGH_WATER_MARK_SQL = "SELECT max(event_date) AS last_update_date FROM fact_vehicle_events"

FACT_WINDOW_SCAN_SQL = """
SELECT * FROM fact_vehicle_events
WHERE event_date BETWEEN DATE '2024-05-04' AND DATE '2024-05-06'
"""

KEY_VIOLATIONS_SQL = """
SELECT 'dim_vehicles' AS table_name, coalesce(vehicle_id, '') AS key_text, count(*) AS rows,
       vehicle_id IS NULL AS has_null
FROM dim_vehicles GROUP BY vehicle_id HAVING count(*) > 1 OR vehicle_id IS NULL
UNION ALL
SELECT 'dim_operating_periods', coalesce(operating_period_id, ''), count(*),
       operating_period_id IS NULL
FROM dim_operating_periods GROUP BY operating_period_id
HAVING count(*) > 1 OR operating_period_id IS NULL
UNION ALL
SELECT 'mart_op_stats', coalesce(vehicle_id, '') || '|' || coalesce(operating_period_id, ''),
       count(*), vehicle_id IS NULL OR operating_period_id IS NULL
FROM mart_op_stats GROUP BY vehicle_id, operating_period_id
HAVING count(*) > 1 OR vehicle_id IS NULL OR operating_period_id IS NULL
"""


def _width_sql(table: str, column: str, width: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
            f"CAST(length({column}) AS INT) AS length FROM {table} "
            f"WHERE length({column}) > {width}")


_WIDTHS = {"event": 12, "organization_id": 6, "vehicle_id": 37, "operating_period_id": 4}
_WIDTH_TABLES = {
    "fact_vehicle_events": ["event", "organization_id", "vehicle_id", "operating_period_id"],
    "dim_vehicles": ["organization_id", "vehicle_id"],
    "dim_operating_periods": ["organization_id", "operating_period_id"],
    "mart_op_stats": ["vehicle_id", "operating_period_id"],
}
TEXT_WIDTH_VIOLATIONS_SQL = (
    "SELECT table_name, column_name, value, length, count(*) AS rows FROM (\n"
    + "\nUNION ALL\n".join(_width_sql(tb, c, _WIDTHS[c]) for tb, cs in _WIDTH_TABLES.items() for c in cs)
    + "\n) GROUP BY table_name, column_name, value, length")

PARSE_EVENT_TIMES_SQL = f"""
SELECT "at", CASE WHEN {ISO_VALID_SQL} THEN CAST(try_cast(CASE WHEN regexp_matches("at", 'Z$|[+-]\\d{{2}}:\\d{{2}}$')
         THEN "at" ELSE "at" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_at,
       coalesce({ISO_VALID_SQL}, false) AS valid
FROM (SELECT DISTINCT "at" FROM vehicle_feed WHERE "at" IS NOT NULL)
"""

CLEAN_EVENTS_SQL = """
SELECT event, "on" AS event_entity_type, "at" AS event_at, data.id AS entity_id,
       CASE WHEN isnan(data.location.lat) THEN NULL ELSE data.location.lat END AS latitude,
       CASE WHEN isnan(data.location.lng) THEN NULL ELSE data.location.lng END AS longitude,
       data."start" AS entity_start, data.finish AS entity_end, organization_id
FROM vehicle_feed
UNION ALL
SELECT event, "on", "at", data.id,
       CASE WHEN isnan(data.location.lat) THEN NULL ELSE data.location.lat END,
       CASE WHEN isnan(data.location.lng) THEN NULL ELSE data.location.lng END,
       data."start", data.finish, organization_id
FROM period_feed
"""

MART_UPSERT_SQL = VEHICLE_PERIOD_DISPLACEMENT_SQL.replace(
    "SELECT f.vehicle_id, f.operating_period_id,", "batch AS (SELECT f.vehicle_id, f.operating_period_id,", 1
) + """)
SELECT * FROM batch
UNION ALL
SELECT m.vehicle_id, m.operating_period_id, m.first_op_update_at, m.first_op_update_latitude,
       m.first_op_update_longitude, m.last_op_update_at, m.last_op_update_latitude,
       m.last_op_update_longitude, m.distance_km
FROM mart_op_stats m ANTI JOIN batch b USING (vehicle_id, operating_period_id)
"""
MART_UPSERT_SQL = MART_UPSERT_SQL.replace("lasts AS (SELECT * FROM flagged WHERE is_last_op_update)\n",
                                          "lasts AS (SELECT * FROM flagged WHERE is_last_op_update),\n", 1)

KEYED_UPSERT_VEHICLES_SQL = VEHICLES_FROM_BATCH_SQL.replace(
    "SELECT reg.vehicle_id, reg.organization_id,",
    ", batch AS (SELECT reg.vehicle_id, reg.organization_id,", 1) + """)
SELECT * FROM batch
UNION ALL
SELECT d.vehicle_id, d.organization_id, d.registered_at, d.deregistered_at,
       d.first_location_update_at, d.first_location_latitude, d.first_location_longitude,
       d.last_location_update_at, d.last_location_latitude, d.last_location_longitude
FROM dim_vehicles d ANTI JOIN batch b USING (vehicle_id)
"""

VEHICLES_CHANGED_BY_UPSERT_SQL = VEHICLES_FROM_BATCH_SQL.replace(
    "SELECT reg.vehicle_id, reg.organization_id,",
    ", batch AS (SELECT reg.vehicle_id, reg.organization_id,", 1) + """)
SELECT b.vehicle_id,
  CASE WHEN d.vehicle_id IS NULL THEN 'new'
       WHEN b.organization_id IS NOT DISTINCT FROM d.organization_id
        AND b.registered_at IS NOT DISTINCT FROM d.registered_at
        AND b.deregistered_at IS NOT DISTINCT FROM d.deregistered_at
        AND b.first_location_update_at IS NOT DISTINCT FROM d.first_location_update_at
        AND b.first_location_latitude IS NOT DISTINCT FROM d.first_location_latitude
        AND b.first_location_longitude IS NOT DISTINCT FROM d.first_location_longitude
        AND b.last_location_update_at IS NOT DISTINCT FROM d.last_location_update_at
        AND b.last_location_latitude IS NOT DISTINCT FROM d.last_location_latitude
        AND b.last_location_longitude IS NOT DISTINCT FROM d.last_location_longitude
       THEN 'same' ELSE 'changed' END AS change
FROM batch b LEFT JOIN dim_vehicles d USING (vehicle_id)
"""

BUILD_VEHICLE_PERIOD_STATS_SQL = f"""
WITH keyed AS (SELECT * FROM fact_vehicle_events
               WHERE vehicle_id IS NOT NULL AND operating_period_id IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, operating_period_id
           ORDER BY event_at, rank) AS r FROM keyed WHERE is_first_op_update) WHERE r = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, operating_period_id
          ORDER BY event_at DESC, rank DESC) AS r FROM keyed WHERE is_last_op_update) WHERE r = 1),
batch AS (
  SELECT f.vehicle_id, f.operating_period_id, f.event_at AS first_op_update_at,
         f.latitude AS first_op_update_latitude, f.longitude AS first_op_update_longitude,
         l.event_at AS last_op_update_at, l.latitude AS last_op_update_latitude,
         l.longitude AS last_op_update_longitude,
         {_km_sql('f.latitude', 'f.longitude', 'l.latitude', 'l.longitude')} AS distance_km
  FROM firsts f JOIN lasts l USING (vehicle_id, operating_period_id))
SELECT * FROM batch
UNION ALL
SELECT m.vehicle_id, m.operating_period_id, m.first_op_update_at, m.first_op_update_latitude,
       m.first_op_update_longitude, m.last_op_update_at, m.last_op_update_latitude,
       m.last_op_update_longitude, m.distance_km
FROM mart_op_stats m ANTI JOIN batch b USING (vehicle_id, operating_period_id)
"""

FACT_COLUMNS_SQL = """
SELECT event, event_at, organization_id, vehicle_id, latitude, longitude, CAST(rank AS INT) AS rank,
       operating_period_id, is_first_update, is_last_update, first_op AS is_first_op_update,
       last_op AS is_last_op_update, event_date
FROM fact"""

BUILD_VEHICLE_EVENTS_FACT_SQL = _with(*FACT_CTES) + FACT_COLUMNS_SQL

PARTITION_REPLACE_FACT_SQL = _with(*FACT_CTES) + """
, batch AS (""" + FACT_COLUMNS_SQL + """)
SELECT * FROM batch
UNION ALL
SELECT event, event_at, organization_id, vehicle_id, latitude, longitude, rank, operating_period_id,
       is_first_update, is_last_update, is_first_op_update, is_last_op_update, event_date
FROM fact_vehicle_events
WHERE event_date NOT IN (SELECT DISTINCT CAST(event_at AS DATE) FROM source_rows)
"""

# Full refresh: periods come from the period feed alone.
RUN_FULL_REFRESH_SQL = VEHICLE_PERIOD_DISPLACEMENT_SQL.replace(
    """periods AS (
  SELECT operating_period_id, organization_id, created_at, started_at, ended_at FROM period_batch
  UNION ALL
  SELECT operating_period_id, organization_id, created_at, started_at, ended_at
  FROM dim_operating_periods
  WHERE operating_period_id NOT IN (SELECT operating_period_id FROM period_batch)
)""", """periods AS (
  SELECT operating_period_id, organization_id, created_at, started_at, ended_at FROM period_batch
)""")

BUILD_VEHICLES_DIMENSION_SQL = r"""
WITH fact AS (SELECT * FROM fact_vehicle_events WHERE vehicle_id IS NOT NULL),
reg AS (SELECT vehicle_id, organization_id, event_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at, rank) AS r
  FROM fact WHERE event = 'register') WHERE r = 1),
dereg AS (SELECT vehicle_id, max(event_at) AS event_at FROM fact WHERE event = 'deregister'
          GROUP BY vehicle_id),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
           ORDER BY event_at, rank) AS r FROM fact WHERE is_first_update) WHERE r = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
          ORDER BY event_at DESC, rank DESC) AS r FROM fact WHERE is_last_update) WHERE r = 1),
batch AS (
  SELECT reg.vehicle_id, reg.organization_id, reg.event_at AS registered_at,
         dereg.event_at AS deregistered_at,
         firsts.event_at AS first_location_update_at, firsts.latitude AS first_location_latitude,
         firsts.longitude AS first_location_longitude,
         lasts.event_at AS last_location_update_at, lasts.latitude AS last_location_latitude,
         lasts.longitude AS last_location_longitude
  FROM reg JOIN dereg USING (vehicle_id) JOIN firsts USING (vehicle_id) JOIN lasts USING (vehicle_id))
SELECT * FROM batch
UNION ALL
SELECT d.vehicle_id, d.organization_id, d.registered_at, d.deregistered_at,
       d.first_location_update_at, d.first_location_latitude, d.first_location_longitude,
       d.last_location_update_at, d.last_location_latitude, d.last_location_longitude
FROM dim_vehicles d ANTI JOIN batch b USING (vehicle_id)
"""

STRICT_DATE_SQL = r"""(CASE WHEN regexp_matches({0}, '^\d{{4}}-\d{{2}}-\d{{2}}$')
  THEN try_cast({0} AS DATE) END)"""

RESOLVE_RUN_WINDOWS_SQL = """
WITH m AS (SELECT max(event_date) AS mark FROM fact_vehicle_events),
r AS (
  SELECT run_id, pipeline_mode AS mode,
         {lo} AS lo, {hi} AS hi, {rd} AS run_day, m.mark
  FROM run_requests, m
), w AS (
  SELECT *, coalesce(CAST(mark + INTERVAL 1 DAY AS DATE), CAST(run_day - INTERVAL 1 DAY AS DATE)) AS inc_lo,
         CAST(run_day - INTERVAL 1 DAY AS DATE) AS inc_hi FROM r
), v AS (
  SELECT *, coalesce(inc_lo > inc_hi, true) AS inc_empty,
         CASE WHEN mode = 'reload' THEN
                CASE WHEN lo IS NULL OR hi IS NULL THEN 'bad_dates' WHEN lo > hi THEN 'reversed' END
              WHEN mode IN ('incremental', 'full_refresh') THEN NULL
              ELSE 'bad_mode' END AS reason
  FROM w
)
SELECT run_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN mode = 'reload' THEN lo
            WHEN mode = 'incremental' AND NOT inc_empty THEN inc_lo END END AS window_from,
       CASE WHEN reason IS NULL THEN CASE WHEN mode = 'reload' THEN hi
            WHEN mode = 'incremental' AND NOT inc_empty THEN inc_hi END END AS window_to,
       reason IS NULL AND mode = 'full_refresh' AS unbounded,
       reason IS NULL AND mode = 'incremental' AND inc_empty AS empty
FROM v
""".format(lo=STRICT_DATE_SQL.format("reload_from"), hi=STRICT_DATE_SQL.format("reload_to"),
           rd=STRICT_DATE_SQL.format("run_date"))

OVERLAPPING_PERIODS_SQL = _with(PERIODS_SQL) + """
, valid AS (SELECT * FROM periods WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
            AND started_at <= ended_at)
SELECT a.operating_period_id AS a, b.operating_period_id AS b,
       CASE WHEN greatest(a.started_at, b.started_at) = least(a.ended_at, b.ended_at)
            THEN 'touch' ELSE 'overlap' END AS kind
FROM valid a JOIN valid b ON a.operating_period_id < b.operating_period_id
 AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
UNION ALL
SELECT operating_period_id, NULL,
       CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'open' ELSE 'inverted' END
FROM periods WHERE started_at IS NULL OR ended_at IS NULL OR started_at > ended_at
"""

RAW_RANGE_COVERAGE_SQL = f"""
WITH req AS (
  SELECT run_id, {STRICT_DATE_SQL.format('reload_from')} AS lo,
         {STRICT_DATE_SQL.format('reload_to')} AS hi
  FROM run_requests WHERE pipeline_mode = 'reload'
), days AS (
  SELECT run_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM req WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
), per_day AS (
  SELECT {UTC_DAY_SQL} AS day, count(*) AS events FROM vehicle_feed
  WHERE {ISO_VALID_SQL} GROUP BY 1
)
SELECT d.run_id, d.day, p.events IS NOT NULL AS present, coalesce(p.events, 0) AS events
FROM days d LEFT JOIN per_day p USING (day)
"""

REPEATED_EVENT_REPORT_SQL = """
SELECT data.id AS vehicle_id, event, "at", count(*) AS copies,
       count(DISTINCT source_file) AS files
FROM vehicle_feed GROUP BY event, "on", "at", data, organization_id HAVING count(*) > 1
"""

PARQUET_RUN_SNAPSHOT_SQL = "SELECT * FROM dim_vehicles"


def _windowed_mart_sql(lo: str, hi: str) -> str:
    """The window's new mart rows: vehicle and period events whose UTC date lies in
    [lo, hi] (SQL date expressions), periods upserted into the stored dimension."""
    sql = VEHICLE_PERIOD_DISPLACEMENT_SQL.replace(
        "source_rows AS (SELECT * FROM vehicle_rows WHERE source_file LIKE '%.json'),",
        f"source_rows AS (SELECT * FROM vehicle_rows WHERE source_file LIKE '%.json'\n"
        f"  AND CAST(event_at AS DATE) BETWEEN {lo} AND {hi}),")
    sql = sql.replace(
        "    FROM period_events) WHERE w = 1",
        f"    FROM period_events WHERE CAST(created_at AS DATE) BETWEEN {lo} AND {hi}) WHERE w = 1")
    return sql


RUN_RELOAD_SQL = _windowed_mart_sql("DATE '2024-05-06'", "DATE '2024-05-19'")

RUN_INCREMENTAL_SQL = _windowed_mart_sql(
    "coalesce((SELECT max(event_date) FROM fact_vehicle_events) + 1, DATE '2024-05-19')",
    "DATE '2024-05-19'")

# Raw JSON lines: objects or arrays of objects whose envelope fields have the declared JSON
# types; everything else gives no event. `json_type` is NULL for an absent path.
_STRING_PATHS = ["$.event", "$.on", "$.at", "$.organization_id", "$.data.id",
                 "$.data.location.at", "$.data.start", "$.data.finish"]
_NUMBER_PATHS = ["$.data.location.lat", "$.data.location.lng"]
_OBJECT_PATHS = ["$.data", "$.data.location"]
_TYPE_CHECKS = " AND ".join(
    [f"coalesce(json_type(obj, '{p}'), 'NULL') IN ('VARCHAR', 'NULL')" for p in _STRING_PATHS]
    + [f"coalesce(json_type(obj, '{p}'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')"
       for p in _NUMBER_PATHS]
    + [f"coalesce(json_type(obj, '{p}'), 'NULL') IN ('OBJECT', 'NULL')" for p in _OBJECT_PATHS])

LINE_OBJECTS_SQL = f"""
typed AS (
  SELECT source_file, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) END AS top
  FROM feed_lines
), objs AS (
  SELECT source_file, line_no, 0 AS element_no, CAST(line AS JSON) AS obj FROM typed WHERE top = 'OBJECT'
  UNION ALL
  SELECT source_file, line_no, unnest(range(CAST(json_array_length(line) AS BIGINT))) AS element_no,
         unnest(json_extract(line, '$[*]')) AS obj
  FROM typed WHERE top = 'ARRAY'
), checked AS (
  SELECT *, json_type(obj) = 'OBJECT' AS is_object,
         json_type(obj) = 'OBJECT' AND {_TYPE_CHECKS} AS typed_ok
  FROM objs
), lines_ok AS (
  SELECT source_file, line_no, bool_and(is_object) AS all_objects, bool_and(typed_ok) AS all_typed,
         count(*) AS n
  FROM checked GROUP BY source_file, line_no
)"""

PARSE_EVENT_LINES_SQL = "WITH " + LINE_OBJECTS_SQL.strip() + """
SELECT c.source_file, c.line_no,
       json_extract_string(obj, '$.event') AS event, json_extract_string(obj, '$.on') AS "on",
       json_extract_string(obj, '$.at') AS "at", json_extract_string(obj, '$.data.id') AS id,
       CAST(json_extract(obj, '$.data.location.lat') AS DOUBLE) AS lat,
       CAST(json_extract(obj, '$.data.location.lng') AS DOUBLE) AS lng,
       json_extract_string(obj, '$.data.location.at') AS location_at,
       json_extract_string(obj, '$.data.start') AS "start",
       json_extract_string(obj, '$.data.finish') AS finish,
       json_extract_string(obj, '$.organization_id') AS organization_id
FROM checked c JOIN lines_ok l USING (source_file, line_no)
WHERE l.all_objects AND l.all_typed
"""

QUARANTINE_BAD_LINES_SQL = "WITH " + LINE_OBJECTS_SQL.strip() + r"""
SELECT t.source_file, t.line_no, t.line,
       CASE WHEN regexp_matches(t.line, '^\s*$') THEN 'blank'
            WHEN t.top IS NULL THEN 'not_json'
            WHEN t.top NOT IN ('OBJECT', 'ARRAY') OR l.n IS NULL OR NOT l.all_objects THEN 'not_object'
            ELSE 'bad_type' END AS reason
FROM typed t LEFT JOIN lines_ok l USING (source_file, line_no)
WHERE t.top IS NULL OR t.top NOT IN ('OBJECT', 'ARRAY') OR l.n IS NULL
   OR NOT (l.all_objects AND l.all_typed)
"""

LAND_RAW_EVENTS_SQL = "WITH " + LINE_OBJECTS_SQL.strip() + r""",
events AS (
  SELECT c.source_file, c.line_no,
         json_extract_string(obj, '$.event') AS event, json_extract_string(obj, '$.on') AS "on",
         json_extract_string(obj, '$.at') AS "at",
         CASE WHEN json_type(obj, '$.data') = 'OBJECT' THEN struct_pack(
           id := json_extract_string(obj, '$.data.id'),
           location := CASE WHEN json_type(obj, '$.data.location') = 'OBJECT' THEN struct_pack(
             lat := CAST(json_extract(obj, '$.data.location.lat') AS DOUBLE),
             lng := CAST(json_extract(obj, '$.data.location.lng') AS DOUBLE),
             "at" := json_extract_string(obj, '$.data.location.at')) END,
           "start" := json_extract_string(obj, '$.data.start'),
           finish := json_extract_string(obj, '$.data.finish')) END AS data,
         json_extract_string(obj, '$.organization_id') AS organization_id
  FROM checked c JOIN lines_ok l USING (source_file, line_no)
  WHERE l.all_objects AND l.all_typed AND c.source_file LIKE '%.json'
)
SELECT """ + UTC_DAY_SQL + r""" AS event_date,
       CASE WHEN regexp_matches(substr(source_file, 1, 10), '^\d{4}-\d{2}-\d{2}$')
            THEN try_cast(substr(source_file, 1, 10) AS DATE) END AS source_date,
       source_file, line_no, event, "on", "at", data, organization_id
FROM events WHERE """ + ISO_VALID_SQL + "\n"

STREAM_QUALITY_COUNTS_SQL = f"""
SELECT {UTC_DAY_SQL} AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE data.location."at" IS NOT NULL
                        AND data.location."at" IS DISTINCT FROM "at") AS location_time_mismatches,
       count(*) FILTER (WHERE "on" = 'vehicle'
                        AND (data."start" IS NOT NULL OR data.finish IS NOT NULL)) AS vehicle_rows_with_bounds,
       count(*) FILTER (WHERE "on" IS DISTINCT FROM 'vehicle') AS ignored_entity_rows
FROM vehicle_feed WHERE {ISO_VALID_SQL} GROUP BY 1
"""

VEHICLE_DAY_ACTIVITY_SQL = _with(VEHICLE_ROWS_SQL) + f"""
, days AS (
  SELECT *, CAST(event_at AS DATE) AS event_date,
         row_number() OVER (PARTITION BY vehicle_id, CAST(event_at AS DATE)
                            ORDER BY event_at, source_file, pos) AS r,
         count(*) OVER (PARTITION BY vehicle_id, CAST(event_at AS DATE)) AS n
  FROM vehicle_rows WHERE event = 'update'
), ends AS (
  SELECT f.vehicle_id, f.event_date, f.n AS updates, f.event_at AS first_update_at,
         l.event_at AS last_update_at,
         {_km_sql('f.latitude', 'f.longitude', 'l.latitude', 'l.longitude')} AS displacement_km
  FROM days f JOIN days l ON f.vehicle_id = l.vehicle_id AND f.event_date = l.event_date
  WHERE f.r = 1 AND l.r = l.n
)
SELECT * FROM ends
"""
