"""Phone sensor features per (pid, local_segment).

Inputs are rows with ``pid``, ``timestamp``, their instance columns
(``local_segment``, ``local_segment_label``) and local time fields.
Every function aggregates with one ``groupBy``; partial aggregation runs
before the shuffle, so a participant with many rows is spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import describe, miller_madow_entropy

SEG = ["pid", "local_segment"]
GRAVITY = 9.807


# -------------------------------------------------------------- calls -----------

CALL_TYPES = {1: "incoming", 2: "outgoing", 3: "missed"}


def ios_calls(rows: DataFrame) -> DataFrame:
    """iOS status sequences per trace (1 ringing, 2 connected, 3 dialing, 4 ended) -> calls.

    In (timestamp, status) order: 1,2,4 or 2,1,4 -> incoming; 3,2,4 or 2,3,4
    -> outgoing; 1,4 -> missed with duration 0; 3,4 -> outgoing with duration
    0. Other sequences (a reused trace included) give no call. The sequence
    is recovered from combinable aggregates (length, first, last, sum), so no
    trace is collected into a list.
    """
    o = F.struct("timestamp", "call_type")
    g = rows.groupBy("pid", "device_id", "trace").agg(
        F.count("*").alias("n"),
        F.min_by("call_type", o).alias("first"),
        F.max_by("call_type", o).alias("last"),
        F.sum("call_type").alias("total"),
        F.sum(F.when(F.col("call_type") == 4, 1).otherwise(0)).alias("ends"),
        F.min("timestamp").alias("timestamp"),
        F.sum("call_duration").alias("duration"),
    )
    first, mid = F.col("first"), F.col("total") - F.col("first") - F.col("last")
    three = (F.col("n") == 3) & (F.col("last") == 4) & (F.col("ends") == 1)
    two = (F.col("n") == 2) & (F.col("last") == 4) & (F.col("ends") == 1)
    pair = F.array_sort(F.array(first, mid))
    call_type = (
        F.when(three & (pair == F.array(F.lit(1), F.lit(2))), 1)
        .when(three & (pair == F.array(F.lit(2), F.lit(3))), 2)
        .when(two & (first == 1), 3)
        .when(two & (first == 3), 2)
    )
    duration = F.when(two, F.lit(0)).otherwise(F.col("duration"))
    return g.select(
        "pid", "device_id", "timestamp", call_type.alias("call_type"), duration.cast("long").alias("call_duration"), "trace"
    ).filter(F.col("call_type").isNotNull())


def unify_calls(rows: DataFrame) -> DataFrame:
    """Android call rows pass unchanged; iOS rows become calls (see :func:`ios_calls`)."""
    ios = F.coalesce(F.col("platform") == "ios", F.lit(False))
    cols = ["pid", "device_id", "timestamp", "call_type", "call_duration", "trace"]
    return rows.filter(~ios).select(*cols).unionByName(ios_calls(rows.filter(ios)))


def _top_contact_per_label(rows: DataFrame, contact: str, label_cols=("pid", "local_segment_label")) -> DataFrame:
    """Most frequent contact per participant and label (ties: first seen in time, then the smallest)."""
    known = rows.filter(F.col(contact).isNotNull())
    per = known.groupBy(*label_cols, contact).agg(F.count("*").alias("_n"), F.min("timestamp").alias("_t"))
    return per.groupBy(*label_cols).agg(
        F.min_by(contact, F.struct(-F.col("_n"), F.col("_t"), F.col(contact))).alias("_top")
    )


def call_features(rows: DataFrame, types=(1, 2, 3)) -> DataFrame:
    """Per call type: count (0 when the instance has other calls), distinctcontacts,
    {mean,sum,min,max,std,mode,entropy}duration (seconds), timefirstcall,
    timelastcall (minute of day) and countmostfrequentcontact.
    """
    top = _top_contact_per_label(rows, "trace", ("pid", "local_segment_label", "call_type"))
    d = rows.join(top, ["pid", "local_segment_label", "call_type"], "left")
    minute = F.col("local_hour") * 60 + F.col("local_minute")
    aggs: list[Column] = []
    for t in types:
        name = CALL_TYPES[t]
        is_t = F.col("call_type") == t
        dur = F.when(is_t, F.col("call_duration").cast("double"))
        aggs += [
            F.count(F.when(is_t, 1)).alias(f"{name}_count"),
            F.count_distinct(F.when(is_t, F.col("trace"))).alias(f"{name}_distinctcontacts"),
            F.avg(dur).alias(f"{name}_meanduration"),
            F.sum(dur).alias(f"{name}_sumduration"),
            F.min(dur).alias(f"{name}_minduration"),
            F.max(dur).alias(f"{name}_maxduration"),
            F.stddev_samp(dur).alias(f"{name}_stdduration"),
            F.mode(dur, True).alias(f"{name}_modeduration"),
            miller_madow_entropy(dur).alias(f"{name}_entropyduration"),
            F.min_by(F.when(is_t, minute), F.when(is_t, F.col("timestamp"))).cast("double").alias(f"{name}_timefirstcall"),
            F.max_by(F.when(is_t, minute), F.when(is_t, F.col("timestamp"))).cast("double").alias(f"{name}_timelastcall"),
            F.count(F.when(is_t & (F.col("trace") == F.col("_top")), 1)).alias(f"{name}_countmostfrequentcontact"),
        ]
    return d.groupBy(*SEG).agg(*aggs)


MESSAGE_TYPES = {1: "received", 2: "sent"}


def message_features(rows: DataFrame, types=(1, 2)) -> DataFrame:
    """Per message type: count, distinctcontacts, timefirstmessage, timelastmessage, countmostfrequentcontact."""
    top = _top_contact_per_label(rows, "trace", ("pid", "local_segment_label", "message_type"))
    d = rows.join(top, ["pid", "local_segment_label", "message_type"], "left")
    minute = F.col("local_hour") * 60 + F.col("local_minute")
    aggs: list[Column] = []
    for t in types:
        name = MESSAGE_TYPES[t]
        is_t = F.col("message_type") == t
        aggs += [
            F.count(F.when(is_t, 1)).alias(f"{name}_count"),
            F.count_distinct(F.when(is_t, F.col("trace"))).alias(f"{name}_distinctcontacts"),
            F.min_by(F.when(is_t, minute), F.when(is_t, F.col("timestamp"))).cast("double").alias(f"{name}_timefirstmessage"),
            F.max_by(F.when(is_t, minute), F.when(is_t, F.col("timestamp"))).cast("double").alias(f"{name}_timelastmessage"),
            F.count(F.when(is_t & (F.col("trace") == F.col("_top")), 1)).alias(f"{name}_countmostfrequentcontact"),
        ]
    return d.groupBy(*SEG).agg(*aggs)


# ------------------------------------------------------- scans (bt, wifi) -------

def scan_features(rows: DataFrame, address: str, dataset_wide_top: bool = False) -> DataFrame:
    """``countscans``, ``uniquedevices`` and ``countscansmostuniquedevice``.

    Addresses compare case-insensitively after trimming. The most seen
    address is taken per participant and label (ties: first seen), or over
    the participant's whole data with ``dataset_wide_top``.
    """
    d = rows.withColumn("_addr", F.upper(F.trim(F.col(address))))
    label_cols = ("pid",) if dataset_wide_top else ("pid", "local_segment_label")
    top = _top_contact_per_label(d, "_addr", label_cols)
    d = d.join(top, list(label_cols), "left")
    return d.groupBy(*SEG).agg(
        F.count("*").alias("countscans"),
        F.count_distinct("_addr").alias("uniquedevices"),
        F.count(F.when(F.col("_addr") == F.col("_top"), 1)).alias("countscansmostuniquedevice"),
    )


# ------------------------------------------------------- accelerometer ----------

def magnitude(x="double_values_0", y="double_values_1", z="double_values_2") -> Column:
    return F.sqrt(F.col(x) ** 2 + F.col(y) ** 2 + F.col(z) ** 2)


def accelerometer_magnitude(rows: DataFrame, prefix: str = "phone_accelerometer_") -> DataFrame:
    """``{max,min,avg,median,std}magnitude`` of the acceleration vector."""
    d = rows.withColumn("_m", magnitude())
    return d.groupBy(*SEG).agg(*describe("_m", "magnitude", prefix=prefix))


def accelerometer_exertion(rows: DataFrame, prefix: str = "phone_accelerometer_") -> DataFrame:
    """Exertional and non-exertional activity episodes from accelerometer minutes.

    Rows are first reduced to one row per local clock minute (so the hot path
    is a combinable aggregate); a minute counts with at least 2 rows and is
    exertional when var x + var y + var z > 0.15 g^2. Episodes are runs of
    consecutive counted minutes of one class within an instance and zone; a
    day has at most 1440 minutes, so the run window is small. Instances
    without a counted minute have zeros.
    """
    minute_key = F.date_trunc("minute", F.col("local_date_time")).cast("timestamp_ntz")
    m = rows.groupBy(*SEG, "local_timezone", minute_key.alias("_minute")).agg(
        F.count("*").alias("_n"),
        (F.var_samp("double_values_0") + F.var_samp("double_values_1") + F.var_samp("double_values_2")).alias("_v"),
    )
    valid = m.groupBy(*SEG).agg(F.count(F.when(F.col("_n") >= 2, 1)).cast("double").alias(f"{prefix}validsensedminutes"))
    m = m.filter(F.col("_n") >= 2)
    m = m.withColumn("_ex", (F.col("_v") > 0.15 * GRAVITY**2).cast("int"))
    w = Window.partitionBy(*SEG, "local_timezone").orderBy("_minute")
    gap = F.timestamp_diff("MINUTE", F.lag("_minute").over(w), F.col("_minute"))
    starts = F.coalesce((gap != 1) | (F.lag("_ex").over(w) != F.col("_ex")), F.lit(True))
    m = m.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    eps = m.groupBy(*SEG, "local_timezone", "_run", "_ex").agg(F.count("*").cast("double").alias("_dur"))
    aggs, zeros = [], []
    for flag, name in ((1, "exertional"), (0, "nonexertional")):
        dur = F.when(F.col("_ex") == flag, F.col("_dur"))
        suffix = f"duration{name}activityepisode"
        for stat, fn in (("sum", F.sum), ("max", F.max), ("min", F.min), ("avg", F.avg), ("median", F.median)):
            zeros.append(f"{prefix}{stat}{suffix}")
            aggs.append(fn(dur).alias(zeros[-1]))
        aggs.append(F.stddev_samp(dur).alias(f"{prefix}std{suffix}"))
    return valid.join(eps.groupBy(*SEG).agg(*aggs), SEG, "left").fillna(0.0, zeros)


# ---------------------------------------------------------------- apps ----------

def app_genres(apps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``genre`` (trimmed, lower-cased) from the catalogue by exact package name."""
    cat = catalogue.select("package_name", F.lower(F.trim("genre")).alias("genre"))
    return apps.join(cat, "package_name", "left")


def app_episodes(apps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each launch lasts until the device's next launch; the last launch gives no episode."""
    from ..functions.sequence import with_neighbours

    d = with_neighbours(apps, ["device_id"], ["timestamp", "package_name"], ["timestamp"])
    return d.filter(F.col("next").isNotNull()).select(
        "pid",
        "device_id",
        "package_name",
        *[c for c in ("genre", "application_name", "is_system_app") if c in apps.columns],
        F.col("timestamp").alias("start_timestamp"),
        F.col("next.timestamp").alias("end_timestamp"),
        ((F.col("next.timestamp") - F.col("timestamp")) / 60000.0).alias("duration_minutes"),
        *carry,
    )


def _entropy_of_counts(count_col: str) -> Column:
    c = F.col(count_col)
    s = F.sum(c)
    return F.ln(s) - F.sum(c * F.ln(c)) / s


def app_event_features(launches: DataFrame, top_package: DataFrame | None = None) -> DataFrame:
    """Group ``all``: count, timeoffirstuse, timeoflastuse (minute of day), frequencyentropy
    (per application name, null under 2 apps); and ``counttop1global`` for the
    participant's most launched package.
    """
    minute = (F.col("local_hour") * 60 + F.col("local_minute")).cast("double")
    base = launches.groupBy(*SEG).agg(
        F.count("*").alias("countall"),
        F.min_by(minute, F.struct("timestamp", "package_name")).alias("timeoffirstuseall"),
        F.max_by(minute, F.struct("timestamp", "package_name")).alias("timeoflastuseall"),
    )
    per_app = launches.groupBy(*SEG, F.coalesce(F.col("application_name"), F.lit("\u0000null")).alias("_app")).agg(
        F.count("*").alias("_n")
    )
    ent = per_app.groupBy(*SEG).agg(
        F.when(F.count("*") >= 2, _entropy_of_counts("_n")).alias("frequencyentropyall")
    )
    if top_package is None:
        top_package = most_launched_package(launches)
    top = launches.join(top_package, "pid", "left").groupBy(*SEG).agg(
        F.count(F.when(F.col("package_name") == F.col("_top"), 1)).alias("counttop1global")
    )
    return base.join(ent, SEG).join(top, SEG)


def most_launched_package(launches: DataFrame) -> DataFrame:
    """``(pid, _top)``: the participant's most launched package (ties: smallest name)."""
    per_pkg = launches.groupBy("pid", "package_name").agg(F.count("*").alias("_n"))
    return per_pkg.groupBy("pid").agg(
        F.min_by("package_name", F.struct(-F.col("_n"), F.col("package_name"))).alias("_top")
    )


def app_episode_features(clipped: DataFrame) -> DataFrame:
    """count, min, max, mean, sum of clipped episode durations (minutes)."""
    return clipped.groupBy(*SEG).agg(
        F.count("*").alias("countepisodeall"),
        F.min("duration").alias("mindurationall"),
        F.max("duration").alias("maxdurationall"),
        F.avg("duration").alias("meandurationall"),
        F.sum("duration").alias("sumdurationall"),
    )


# ------------------------------------------------------------ data yield --------

def sensed_seconds(frames: list[DataFrame], owners: DataFrame) -> DataFrame:
    """Distinct ``(pid, device_id, timestamp)`` seconds at which any sensor of a phone in ``owners`` has a row.

    ``frames`` are raw sensor tables. Only device and second are read, repeats go before anything moves, and owners are
    joined once for all sensors.
    """
    second = (F.floor(F.col("timestamp") / 1000) * 1000).alias("timestamp")
    seconds = reduce(DataFrame.unionByName, [f.select("device_id", second) for f in frames]).distinct()
    return seconds.join(owners, "device_id").select("pid", "device_id", "timestamp")


def data_yield(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``ratiovalidyieldedminutes`` and ``ratiovalidyieldedhours`` per instance.

    ``rows`` are sensed instants with ``start_ms``/``end_ms`` of their instance.
    Minute and hour bins count from the instance start; an hour is valid when
    its minutes / min(L, 60) exceed ``threshold``.
    """
    off = F.col("timestamp") - F.col("start_ms")
    d = rows.withColumn("_L", (F.col("end_ms") - F.col("start_ms")) / 60000.0).withColumn(
        "_min", F.floor(off / 60000)
    ).withColumn("_hour", F.floor(off / 3600000))
    hours = d.groupBy(*SEG, "_hour").agg(
        F.count_distinct("_min").alias("_m"), F.min("_L").alias("_L")
    ).withColumn("_valid", (F.col("_m") / F.least(F.col("_L"), F.lit(60.0))) > threshold)
    return hours.groupBy(*SEG).agg(
        (F.sum("_m") / F.min("_L")).alias("ratiovalidyieldedminutes"),
        F.when(F.min("_L") / 60.0 > 1, F.sum(F.col("_valid").cast("double")) / (F.min("_L") / 60.0))
        .otherwise(F.sum(F.col("_valid").cast("double")))
        .alias("ratiovalidyieldedhours"),
    )


# ---------------------------------------------------------------- light ---------

def light_features(rows: DataFrame, prefix: str = "phone_light_") -> DataFrame:
    """``count`` and ``{max,min,avg,median,std}lux``."""
    return rows.groupBy(*SEG).agg(
        F.count("*").alias(f"{prefix}count"), *describe("double_light_lux", "lux", prefix=prefix)
    )


def update_app_catalogue(catalogue: DataFrame, launched: DataFrame) -> DataFrame:
    """Complete the catalogue: packages without a genre take it from their stored store page.

    The genre is the text of the ``itemprop="genre"`` element, lower-cased,
    spaces and ``&`` removed; ``unknown`` when there is no page, no such
    element, or the page says Not Found. Returns package_name, genre, source.
    """
    names = catalogue.select("package_name").unionByName(launched.select("package_name")).distinct()
    c = names.join(catalogue, "package_name", "left")
    found = F.regexp_extract(F.col("store_page"), r'itemprop="genre"[^>]*>([^<]*)<', 1)
    page_genre = F.regexp_replace(F.lower(found), r"[\s&]", "")
    from_page = (
        F.when(F.col("store_page").isNull(), F.lit("unknown"))
        .when(F.col("store_page").contains("Not Found"), F.lit("unknown"))
        .when(page_genre == "", F.lit("unknown"))
        .otherwise(page_genre)
    )
    has = F.col("genre").isNotNull()
    return c.select(
        "package_name",
        F.when(has, F.trim("genre")).otherwise(from_page).alias("genre"),
        F.when(has, F.lit("catalogue")).otherwise(F.lit("page")).alias("source"),
    )
