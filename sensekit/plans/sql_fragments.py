"""SQL building blocks (DuckDB dialect) shared by the test statements of several jobs.

Each job module keeps, beside its job, a complete query stating what the job
returns over the study tables registered as views under their names; these
common table expressions are the parts they share: roster owners, the
cleaned zone history, rows with their as-of zone, and the unlock-episode
rules. The SQL takes a different route from the Spark code where it can: an
``ASOF JOIN`` for zones, the screen rules as staged filters, and clipped
durations summed over explicit minute slices.
"""

OWNERS_CTE = """
owner_ids AS (
    SELECT DISTINCT pid, device_id, pos, platforms, n_ids FROM (
        SELECT pid,
               trim(unnest(ids)) AS device_id,
               generate_subscripts(ids, 1) AS pos,
               list_filter(list_transform(string_split(coalesce(phone_platforms, ''), ';'), lambda x: lower(trim(x))), lambda x: x <> '') AS platforms,
               len(ids) AS n_ids
        FROM (SELECT pid, phone_platforms,
                     list_filter(list_transform(string_split(coalesce(phone_device_ids, ''), ';'), lambda x: trim(x)), lambda x: x <> '') AS ids
              FROM participants)
    )
),
owners AS (
    SELECT device_id, min(pid) AS pid,
           min(CASE WHEN len(platforms) = 1 THEN platforms[1] WHEN len(platforms) = n_ids THEN platforms[pos] END) AS platform
    FROM owner_ids GROUP BY device_id HAVING count(DISTINCT pid) = 1
)"""


HISTORY_CTE = r"""
zone_rows AS (
    SELECT DISTINCT device_id, "timestamp",
           trim(regexp_extract(timezone, '([A-Za-z][A-Za-z_]*(/[A-Za-z0-9_+\-]+)+)', 1)) AS tzcode
    FROM timezones WHERE "timestamp" IS NOT NULL
),
zone_marked AS (
    SELECT *, lag(tzcode) OVER (PARTITION BY device_id ORDER BY "timestamp", tzcode) AS prev_tz
    FROM zone_rows WHERE tzcode <> ''
),
zone_history AS (
    SELECT device_id, tzcode, "timestamp" AS valid_from,
           lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", tzcode) AS valid_to
    FROM zone_marked WHERE prev_tz IS NULL OR prev_tz <> tzcode
)"""


def zoned_cte(table: str, name: str = "zoned") -> str:
    """Rows of roster phones of ``table`` (distinct) with their as-of zone and local wall clock."""
    return f"""
{name}_raw AS (SELECT DISTINCT t.*, o.pid, o.platform FROM {table} t JOIN owners o USING (device_id)),
{name}_asof AS (
    SELECT r.*, h.tzcode,
           (SELECT min(valid_from) FROM zone_history z WHERE z.device_id = r.device_id) AS first_from
    FROM {name}_raw r ASOF LEFT JOIN zone_history h ON r.device_id = h.device_id AND r."timestamp" >= h.valid_from
),
{name} AS (
    SELECT * EXCLUDE (tzcode, first_from),
           coalesce(tzcode, 'America/New_York') AS local_timezone,
           timezone(coalesce(tzcode, 'America/New_York'), make_timestamptz(("timestamp" // 1000) * 1000000)) AS local_date_time
    FROM {name}_asof WHERE first_from IS NULL OR "timestamp" >= first_from
)"""


def screen_episode_ctes(source: str) -> str:
    """The unlock-episode rules as successive filters over ``source`` (pid, device_id, timestamp, screen_status, platform)."""
    w = "PARTITION BY device_id ORDER BY \"timestamp\", screen_status"
    return f"""
ios_marks AS (
    SELECT *, lag(screen_status) OVER ({w}) AS ps, lead(screen_status) OVER ({w}) AS ns
    FROM {source} WHERE platform = 'ios'
),
screen_rows AS (
    SELECT pid, device_id, "timestamp", screen_status, local_timezone FROM {source} WHERE platform IS DISTINCT FROM 'ios'
    UNION ALL
    SELECT pid, device_id, "timestamp", CASE WHEN screen_status = 2 THEN 0 ELSE screen_status END, local_timezone
    FROM ios_marks WHERE (screen_status = 3 AND ns = 2) OR (screen_status = 2 AND ps = 3)
),
s1 AS (SELECT *, lag(screen_status) OVER ({w}) AS ps, lag("timestamp") OVER ({w}) AS pt FROM screen_rows),
s1_kept AS (SELECT * EXCLUDE (ps, pt) FROM s1 WHERE NOT coalesce(screen_status = 2 AND ps = 1 AND "timestamp" - pt < 50, false)),
s2 AS (SELECT *, lag(screen_status) OVER ({w}) AS ps, lag("timestamp") OVER ({w}) AS pt FROM s1_kept),
s2_kept AS (SELECT * EXCLUDE (ps, pt) FROM s2 WHERE NOT coalesce(screen_status = 2 AND ps = 0 AND "timestamp" - pt < 50, false)),
s3 AS (
    SELECT *, lag(screen_status) OVER ({w}) AS ps, lag("timestamp") OVER ({w}) AS pt,
              lead(screen_status) OVER ({w}) AS ns, lead("timestamp") OVER ({w}) AS nt
    FROM s2_kept
),
swapped AS (
    SELECT pid, device_id, "timestamp", local_timezone, screen_status AS orig,
           CASE WHEN screen_status = 1 AND ps = 3 AND "timestamp" - pt < 800 THEN 3
                WHEN screen_status = 3 AND ns = 1 AND nt - "timestamp" < 800 THEN 1
                ELSE screen_status END AS st
    FROM s3
),
no_on AS (
    SELECT *, lead(st) OVER (PARTITION BY device_id ORDER BY "timestamp", orig) AS next_st,
              lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", orig) AS next_ts
    FROM swapped WHERE st <> 1
),
episodes AS (
    SELECT pid, device_id, local_timezone,
           row_number() OVER (PARTITION BY device_id ORDER BY "timestamp") - 1 AS episode_id,
           "timestamp" AS start_timestamp, next_ts AS end_timestamp
    FROM no_on WHERE st = 3 AND next_st = 0
)"""
