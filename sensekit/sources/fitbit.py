"""Raw tracker API payloads -> flat tables.

Each row of the raw table holds one JSON payload (``fitbit_data``) with its
upload ``timestamp`` and ``device_id``. Payloads are parsed with ``from_json``
against explicit schemas, on the executors, column-wise. Times inside
payloads are local wall clocks without a zone (``TIMESTAMP_NTZ``).

Rules shared by all flatteners: payloads that do not parse, or that lack the
expected top-level key, give no rows; identical raw rows count once; when
distinct payloads give the same (device, local time), the latest upload wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = {
    "activities-heart": "heartrate",
    "activities-steps": "steps",
    "activities-calories": "calories",
    "sleep": "sleep",
}

_ZONE = "array<struct<name:string,min:double,max:double,caloriesOut:double>>"
HEART_SCHEMA = (
    f"`activities-heart` array<struct<dateTime:string,value:string,heartRateZones:{_ZONE}>>,"
    "`activities-heart-intraday` struct<dataset:array<struct<time:string,value:double>>>"
)
STEPS_SCHEMA = (
    "`activities-steps` array<struct<dateTime:string,value:string>>,"
    "`activities-steps-intraday` struct<datasetInterval:double,dataset:array<struct<time:string,value:double>>>"
)
CALORIES_SCHEMA = (
    "`activities-calories` array<struct<dateTime:string,value:string>>,"
    "`activities-calories-intraday` struct<dataset:array<struct<time:string,level:int,mets:double,value:double>>>"
)
_LEVEL = "array<struct<dateTime:string,level:string,seconds:long>>"
SLEEP_SCHEMA = (
    "sleep array<struct<logId:long,dateOfSleep:string,startTime:string,endTime:string,duration:long,"
    "efficiency:double,isMainSleep:boolean,minutesAfterWakeup:int,minutesAsleep:int,minutesAwake:int,"
    "minutesToFallAsleep:int,timeInBed:int,type:string,awakeCount:int,"
    "minuteData:array<struct<dateTime:string,value:string>>,"
    f"levels:struct<data:{_LEVEL},shortData:{_LEVEL}>>>"
)


def _keys(c: str = "fitbit_data") -> Column:
    return F.json_object_keys(F.col(c))


def _is_json(c: str = "fitbit_data") -> Column:
    """Whether the text is one JSON value. Inside brackets, text after the value no longer goes unnoticed."""
    listed = F.concat(F.lit("["), F.col(c), F.lit("]"))
    return F.try_parse_json(listed).isNotNull() & F.coalesce(F.json_array_length(listed) == 1, F.lit(False))


def _distinct_payloads(raw: DataFrame) -> DataFrame:
    return raw.select("timestamp", "device_id", "fitbit_data").dropDuplicates()


def _parsed(raw: DataFrame, key: str, schema: str) -> DataFrame:
    """Distinct payloads that parse and hold ``key``, with the parsed struct in ``j``."""
    d = _distinct_payloads(raw).filter(F.array_contains(_keys(), key) & _is_json())
    return d.withColumn("j", F.from_json("fitbit_data", schema))


def _at(date_col: Column, time_col: Column) -> Column:
    return F.to_timestamp_ntz(F.concat_ws(" ", date_col, time_col), F.lit("yyyy-MM-dd HH:mm:ss"))


def _wallclock(text: Column) -> Column:
    """``2026-03-21T23:26:53.000`` -> wall clock to the second."""
    return F.to_timestamp_ntz(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def latest_upload(rows: DataFrame, keys=("device_id", "local_date_time")) -> DataFrame:
    """One row per key: the row from the latest upload (ties broken by the row's values)."""
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys and c != "timestamp"]
    rec = F.struct(*others)
    best = rows.groupBy(*keys).agg(F.max_by(rec, F.struct("timestamp", rec)).alias("_r"))
    return best.select(*keys, "_r.*")


# ----------------------------------------------------------------- quarantine ---

def classify_payloads(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """Sort each distinct raw payload into a data kind or a quarantine reason.

    ``kind``: heartrate, steps, calories or sleep by top-level key.
    ``reason`` (first failing): invalid_json, api_error, no_data_key,
    unknown_device; null for a good payload. ``copies`` counts identical raw
    rows; ``pid`` is the owner of the device or null.
    """
    g = raw.groupBy("device_id", "timestamp", "fitbit_data").agg(F.count("*").alias("copies"))
    keys = _keys()
    kind = F.lit(None).cast("string")
    for k, name in reversed(list(KINDS.items())):
        kind = F.when(F.array_contains(keys, k), F.lit(name)).otherwise(kind)
    g = g.withColumn("_json", _is_json()).withColumn("_keys", keys).withColumn("kind", F.when(F.col("_json"), kind))
    g = g.join(owners.select("device_id", "pid"), "device_id", "left")
    reason = (
        F.when(~F.col("_json"), F.lit("invalid_json"))
        .when(F.array_contains("_keys", "errors"), F.lit("api_error"))
        .when(F.col("kind").isNull(), F.lit("no_data_key"))
        .when(F.col("pid").isNull(), F.lit("unknown_device"))
    )
    return g.withColumn("reason", reason).drop("_json", "_keys")


# ------------------------------------------------------------------ heart rate ---

def _zones(j: str = "j") -> tuple[Column, Column]:
    """Zones at top level, or under ``value``; resting rate as number or ``value.restingHeartRate``."""
    first = F.get(F.col(f"{j}.`activities-heart`"), F.lit(0))
    value = first["value"]
    nested = F.from_json(value, f"struct<heartRateZones:{_ZONE},restingHeartRate:double>")
    zones = F.coalesce(first["heartRateZones"], nested["heartRateZones"])
    resting = F.when(F.trim(value).rlike(r"^-?[0-9]+(\.[0-9]+)?$"), value.cast("double")).otherwise(
        nested["restingHeartRate"]
    )
    return zones, resting


def heartrate_summary(raw: DataFrame) -> DataFrame:
    """Daily resting rate and calories per zone (Out of Range, Fat Burn, Cardio, Peak)."""
    d = _parsed(raw, "activities-heart", HEART_SCHEMA)
    zones, resting = _zones()
    first = F.get(F.col("j.`activities-heart`"), F.lit(0))

    def cal(name):
        return F.get(F.filter(zones, lambda z: z["name"] == name), F.lit(0))["caloriesOut"]

    rows = d.select(
        "timestamp",
        "device_id",
        _at(first["dateTime"], F.lit("00:00:00")).alias("local_date_time"),
        resting.alias("heartrate_daily_restinghr"),
        cal("Out of Range").alias("heartrate_daily_caloriesoutofrange"),
        cal("Fat Burn").alias("heartrate_daily_caloriesfatburn"),
        cal("Cardio").alias("heartrate_daily_caloriescardio"),
        cal("Peak").alias("heartrate_daily_caloriespeak"),
    ).filter(F.col("local_date_time").isNotNull())
    return latest_upload(rows)


def heartrate_intraday(raw: DataFrame) -> DataFrame:
    """Per-sample heart rate with the first zone (payload order) whose range contains it."""
    d = _parsed(raw, "activities-heart", HEART_SCHEMA)
    zones, _ = _zones()
    first = F.get(F.col("j.`activities-heart`"), F.lit(0))
    s = d.select(
        "timestamp",
        "device_id",
        first["dateTime"].alias("_date"),
        zones.alias("_zones"),
        F.explode("j.`activities-heart-intraday`.dataset").alias("_s"),
    )
    hr = F.col("_s.value")
    zone = F.get(F.filter("_zones", lambda z: (z["min"] <= hr) & (hr <= z["max"])), F.lit(0))["name"]
    rows = s.select(
        "timestamp",
        "device_id",
        _at(F.col("_date"), F.col("_s.time")).alias("local_date_time"),
        hr.alias("heartrate"),
        F.lower(F.regexp_replace(zone, r"\s+", "")).alias("heartrate_zone"),
    ).filter(F.col("local_date_time").isNotNull())
    return latest_upload(rows)


# ------------------------------------------------------------- steps, calories ---

def steps_summary(raw: DataFrame) -> DataFrame:
    """Daily step totals at local midnight."""
    d = _parsed(raw, "activities-steps", STEPS_SCHEMA)
    first = F.get(F.col("j.`activities-steps`"), F.lit(0))
    rows = d.select(
        "timestamp",
        "device_id",
        _at(first["dateTime"], F.lit("00:00:00")).alias("local_date_time"),
        F.trim(first["value"]).try_cast("double").cast("int").alias("steps"),
    ).filter(F.col("local_date_time").isNotNull())
    return latest_upload(rows)


def steps_intraday(raw: DataFrame) -> DataFrame:
    """Step counts per sample (zero-step samples kept) and ``interval_minutes``, the payload's time between samples."""
    d = _parsed(raw, "activities-steps", STEPS_SCHEMA)
    first = F.get(F.col("j.`activities-steps`"), F.lit(0))
    s = d.select(
        "timestamp", "device_id", first["dateTime"].alias("_date"),
        F.col("j.`activities-steps-intraday`.datasetInterval").alias("interval_minutes"),
        F.explode("j.`activities-steps-intraday`.dataset").alias("_s"),
    )
    rows = s.select(
        "timestamp",
        "device_id",
        _at(F.col("_date"), F.col("_s.time")).alias("local_date_time"),
        F.col("_s.value").cast("int").alias("steps"),
        "interval_minutes",
    ).filter(F.col("local_date_time").isNotNull())
    return latest_upload(rows)


def calories_intraday(raw: DataFrame) -> DataFrame:
    """Calorie samples with activity level (0-3), METs (payload value / 10) and calories."""
    d = _parsed(raw, "activities-calories", CALORIES_SCHEMA)
    first = F.get(F.col("j.`activities-calories`"), F.lit(0))
    s = d.select(
        "timestamp", "device_id", first["dateTime"].alias("_date"),
        F.explode("j.`activities-calories-intraday`.dataset").alias("_s"),
    )
    rows = s.select(
        "timestamp",
        "device_id",
        _at(F.col("_date"), F.col("_s.time")).alias("local_date_time"),
        F.col("_s.level").cast("int").alias("level"),
        (F.col("_s.mets") / 10.0).alias("mets"),
        F.col("_s.value").cast("double").alias("value"),
    ).filter(F.col("local_date_time").isNotNull())
    return latest_upload(rows)


# ---------------------------------------------------------------------- sleep ---

def _sleep_records(raw: DataFrame) -> DataFrame:
    d = _parsed(raw, "sleep", SLEEP_SCHEMA)
    return d.select("timestamp", "device_id", F.explode("j.sleep").alias("r"))


def sleep_summary(raw: DataFrame) -> DataFrame:
    """One row per recorded sleep; ``type`` is classic for the older API (``awakeCount``)."""
    r = _sleep_records(raw)
    out = r.select(
        "timestamp",
        "device_id",
        _wallclock(F.col("r.startTime")).alias("local_start_date_time"),
        _wallclock(F.col("r.endTime")).alias("local_end_date_time"),
        F.col("r.efficiency").alias("efficiency"),
        F.col("r.minutesAfterWakeup").alias("minutes_after_wakeup"),
        F.col("r.minutesAsleep").alias("minutes_asleep"),
        F.col("r.minutesAwake").alias("minutes_awake"),
        F.col("r.minutesToFallAsleep").alias("minutes_to_fall_asleep"),
        F.col("r.timeInBed").alias("minutes_in_bed"),
        F.col("r.isMainSleep").cast("int").alias("is_main_sleep"),
        F.when(F.col("r.awakeCount").isNotNull(), F.lit("classic")).otherwise(F.col("r.type")).alias("type"),
    ).filter(F.col("local_start_date_time").isNotNull())
    latest = latest_upload(out, ("device_id", "local_start_date_time", "is_main_sleep"))
    return latest.select(*[c for c in out.columns if c != "timestamp"])


def sleep_intraday(raw: DataFrame) -> DataFrame:
    """Sleep level rows per record: ``(device_id, type_episode_id, local_date_time, duration, is_main_sleep, type, level)``.

    Older API: one 60 s row per ``minuteData`` entry (1 asleep, 2 restless,
    3 awake), dated from the start date until the clock passes midnight.
    Classic levels: rows as given. Stages: 30 s ticks; a tick inside a
    ``shortData`` entry becomes ``wake``. ``type_episode_id`` numbers each
    device's records from 0 in start order. Of a sleep uploaded again, the
    latest upload counts.
    """
    r = _sleep_records(raw).select(
        "timestamp",
        "device_id",
        "r",
        _wallclock(F.col("r.startTime")).alias("_start"),
        _wallclock(F.col("r.endTime")).alias("_end"),
        F.col("r.isMainSleep").alias("_main"),
    ).filter(F.col("_start").isNotNull())
    r = latest_upload(r, ("device_id", "_start", "_main"))
    w = Window.partitionBy("device_id").orderBy("_start", F.col("r.isMainSleep").desc())
    r = r.withColumn("type_episode_id", (F.row_number().over(w) - 1).cast("long"))
    is_v1 = F.col("r.awakeCount").isNotNull()
    kind = F.when(is_v1, F.lit("classic")).otherwise(F.col("r.type"))
    base = ["device_id", "type_episode_id", F.col("r.isMainSleep").cast("int").alias("is_main_sleep"), kind.alias("type")]

    v1 = r.filter(is_v1).select(*base, "_start", "_end", F.explode("r.minuteData").alias("_m"))
    same_day = F.col("_m.dateTime") >= F.date_format("_start", "HH:mm:ss")
    day = F.when(same_day, F.to_date("_start")).otherwise(F.date_add(F.to_date("_start"), 1))
    v1 = v1.select(
        "device_id", "type_episode_id", "is_main_sleep", "type",
        _at(F.date_format(day, "yyyy-MM-dd"), F.col("_m.dateTime")).alias("local_date_time"),
        F.lit(60).alias("duration"),
        F.element_at(F.array(F.lit("asleep"), F.lit("restless"), F.lit("awake")), F.col("_m.value").cast("int")).alias("level"),
    )

    classic = r.filter(~is_v1 & (F.col("r.type") == "classic")).select(
        *base, F.explode("r.levels.data").alias("_d")
    ).select(
        "device_id", "type_episode_id", "is_main_sleep", "type",
        _wallclock(F.col("_d.dateTime")).alias("local_date_time"),
        F.col("_d.seconds").cast("int").alias("duration"),
        F.col("_d.level").alias("level"),
    )

    stages = r.filter(~is_v1 & (F.col("r.type") == "stages")).select(
        *base, F.col("r.levels.shortData").alias("_short"), F.explode("r.levels.data").alias("_d")
    )
    n = F.floor(F.col("_d.seconds") / 30)
    stages = stages.filter(n > 0).withColumn("_i", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
    tick = F.timestamp_add("SECOND", F.col("_i") * 30, _wallclock(F.col("_d.dateTime")))
    stages = stages.withColumn("local_date_time", tick)

    def inside(s):
        s0 = _wallclock(s["dateTime"])
        return (F.col("local_date_time") >= s0) & (
            F.col("local_date_time") < F.timestamp_add("SECOND", s["seconds"], s0)
        )

    stages = stages.select(
        "device_id", "type_episode_id", "is_main_sleep", "type", "local_date_time",
        F.lit(30).alias("duration"),
        F.when(F.exists(F.coalesce("_short", F.array()), inside), F.lit("wake")).otherwise(F.col("_d.level")).alias("level"),
    )
    return v1.unionByName(classic).unionByName(stages)


def sleep_day(summary: DataFrame, last_night_end: int = 660) -> DataFrame:
    """Assign each sleep to ``sleep_day = date(start - last_night_end minutes)`` and add
    one empty row for every day without a sleep, up to the last sleep day + 1."""
    s = summary.withColumn(
        "sleep_day", F.to_date(F.timestamp_add("MINUTE", F.lit(-last_night_end), F.col("local_start_date_time")))
    )
    span = s.groupBy("device_id").agg(F.min("sleep_day").alias("d0"), F.max("sleep_day").alias("d1"))
    days = span.select("device_id", F.explode(F.sequence("d0", F.date_add("d1", 1))).alias("sleep_day"))
    recs = s.select("device_id", "sleep_day", "local_start_date_time", "is_main_sleep")
    missing = days.join(recs.select("device_id", "sleep_day").distinct(), ["device_id", "sleep_day"], "left_anti")
    empty = missing.select(
        "device_id", "sleep_day",
        F.lit(None).cast("timestamp_ntz").alias("local_start_date_time"),
        F.lit(None).cast("int").alias("is_main_sleep"),
    )
    return recs.unionByName(empty)
