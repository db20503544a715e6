"""The streaming jobs.

Each ``start_*`` function builds and starts one streaming query over a
source path and returns it (``available_now=False`` keeps it running on a
30-second trigger); each ``*_result`` reads what the query wrote, and the
``drain_*`` functions close a bounded replay. ``tracelens.plans.streams``
runs whole replays over stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tracelens import schemas
from tracelens.operators.lifecycle import job_final_state_fold, job_final_state_view, user_submit_sessions
from tracelens.operators.machines import not_sentinel
from tracelens.schemas import (
    ENDING_EVENTS,
    EVICT,
    MACHINE_ADD,
    MACHINE_REMOVE,
    MACHINE_UPDATE,
    SCHEDULE,
    SUBMIT,
    TIME_AFTER_TRACE,
    UPDATE_RUNNING,
    US_PER_5_MIN,
)
from tracelens.sources.ingest import VALID, tag_rows
from tracelens.sources.versioned import VERSION, latest_version, read_latest, write_version
from tracelens.streaming.common import (
    event_time,
    missing_keys,
    read_all_versions_inferred,
    read_stream,
    versioned_sink,
)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start with ``availableNow`` (process what is there, then stop) or every 30 seconds."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _split(kw: dict) -> tuple[dict, bool]:
    """Reader options and the trigger choice from a start function's keywords."""
    kw = dict(kw)
    return kw, kw.pop("available_now", True)


# ------------------------------------------------ eviction rate per class

EVICTION_RATE_SCHEMA = StructType(
    [
        StructField("scheduling_class", schemas.TASK_EVENTS["scheduling_class"].dataType),
        StructField("events", LongType()),
        StructField("evictions", LongType()),
    ]
)


def start_task_eviction_rate(spark: SparkSession, source: str, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running per-class task event and eviction counts, kept in the state store.

    Complete mode: each batch writes the whole current table as a new version.
    """
    kw, available_now = _split(kw)
    ev = read_stream(spark, source, "task_events", **kw)
    counts = ev.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == EVICT).alias("evictions")
    )
    return _start(counts, "complete", versioned_sink(out), checkpoint, available_now)


def task_eviction_rate_result(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, out, EVICTION_RATE_SCHEMA)
    if latest is None:
        latest = spark.createDataFrame([], EVICTION_RATE_SCHEMA)
    return latest.withColumn("eviction_rate", F.col("evictions") / F.col("events"))


# ------------------------------------------------------ machine downtime

_DOWN_ROW = StructType(
    [
        StructField("machine_id", LongType()),
        StructField("time_us", LongType()),
        StructField("event_type", schemas.MACHINE_EVENTS["event_type"].dataType),
        StructField("cpu", schemas.MACHINE_EVENTS["cpu"].dataType),
    ]
)
_DOWN_STATE = StructType([*_DOWN_ROW.fields, StructField("anchor", schemas.MACHINE_EVENTS["event_type"].dataType)])
_DOWN_META = StructType([StructField("max_time_us", LongType()), StructField("final_until_us", LongType())])
_CORRECTED = StructType([StructField("machine_id", LongType())])


def _earlier_versions(spark: SparkSession, root: str, schema: StructType, version: int) -> DataFrame:
    """Everything written to ``root`` before this version."""
    if latest_version(spark, root, before=version) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema.fields, StructField(VERSION, LongType())])).parquet(root).where(F.col(VERSION) < version).drop(VERSION)


def _downtime_step(
    spark: SparkSession, batch: DataFrame | None, root: str, version: int, lateness_us: int, drain: bool
) -> None:
    """Advance the per-machine downtime state by one batch (or drain it at the end).

    State per machine: the rows not yet final (later than the finality
    point) plus the last final row, the predecessor of the next ones. Rows are
    final once the largest time seen is more than ``lateness_us`` past them; an
    ADD becomes an interval when it is final, so rows in time never change an
    emitted interval.

    Rows from before the previous finality point are too late. They are
    counted, and all intervals of their machines are worked out again from the
    machine's full history and replace what was emitted for it before.
    """
    state = read_latest(spark, f"{root}/state", _DOWN_STATE, before=version)
    meta_df = read_latest(spark, f"{root}/meta", _DOWN_META, before=version)
    prev_max, prev_final = meta_df.first() if meta_df is not None else (None, None)
    state = spark.createDataFrame([], _DOWN_STATE) if state is None else state
    rows, batch_max, late = spark.createDataFrame([], _DOWN_ROW), None, 0
    if batch is not None:
        batch = batch.where(not_sentinel()).select("machine_id", "time_us", "event_type", "cpu").persist()
        rows = batch.where((F.col("event_type") != MACHINE_UPDATE) & (F.col("time_us") != 0))
        batch_max = batch.agg(F.max("time_us")).first()[0]
    too_late = rows.where(F.col("time_us") < F.lit(prev_final))
    if batch is not None:
        late = too_late.count()
        write_version(rows, f"{root}/events", version)
    new_max = max([v for v in (prev_max, batch_max) if v is not None], default=None)
    if drain:
        final_until = TIME_AFTER_TRACE
    else:
        final_until = None if new_max is None else new_max - lateness_us

    allrows = state.unionByName(rows.withColumn("anchor", F.lit(0)))
    if late:
        corrected = too_late.select("machine_id").distinct()
        write_version(corrected, f"{root}/corrected", version)
        history = _earlier_versions(spark, f"{root}/events", _DOWN_ROW, version).unionByName(rows)
        history = history.join(corrected, "machine_id", "left_semi").withColumn("anchor", F.lit(0))
        allrows = allrows.join(corrected, "machine_id", "left_anti").unionByName(history)
    allrows = allrows.persist()
    fin = F.lit(final_until if final_until is not None else -1)
    w = Window.partitionBy("machine_id").orderBy(
        F.col("time_us"), F.col("event_type").desc(), F.col("cpu").asc_nulls_first(), F.col("anchor").desc()
    )
    ordered = allrows.withColumn("down_us", F.lag("time_us").over(w)).withColumn("prev_type", F.lag("event_type").over(w))
    intervals = ordered.where(
        (F.col("anchor") == 0)
        & (F.col("event_type") == MACHINE_ADD)
        & F.col("down_us").isNotNull()
        & (F.col("time_us") < fin)
    ).select(
        "machine_id",
        "down_us",
        F.col("time_us").alias("up_us"),
        "cpu",
        (F.col("time_us") - F.col("down_us")).alias("downtime_us"),
        ((F.col("time_us") - F.col("down_us")).cast("double") * F.col("cpu")).alias("lost_cpu_us"),
        (F.col("prev_type") == MACHINE_REMOVE).alias("after_remove"),
    )
    write_version(intervals, f"{root}/intervals", version)
    # Next state: pending rows, plus each machine's last final row as anchor.
    last_final = F.row_number().over(
        Window.partitionBy("machine_id").orderBy(
            F.col("time_us").desc(), F.col("event_type").asc(), F.col("cpu").desc_nulls_last(), F.col("anchor").asc()
        )
    )
    final_rows = allrows.where(F.col("time_us") < fin).withColumn("r", last_final).where(F.col("r") == 1)
    pending = allrows.where(F.col("time_us") >= fin)
    next_state = pending.unionByName(final_rows.drop("r").withColumn("anchor", F.lit(1)))
    write_version(next_state.select(*[f.name for f in _DOWN_STATE.fields]), f"{root}/state", version)
    write_version(spark.createDataFrame([(late,)], "too_late long"), f"{root}/too_late", version)
    # Written last: the next batch starts from here.
    write_version(spark.createDataFrame([(new_max, final_until)], _DOWN_META), f"{root}/meta", version)
    allrows.unpersist()
    if batch is not None:
        batch.unpersist()


def start_machine_downtime(
    spark: SparkSession, source: str, root: str, checkpoint: str, lateness_us: int = 24 * 3_600_000_000, **kw
) -> StreamingQuery:
    """Maintenance downtime intervals emitted as machine events stream in, in any order."""
    kw, available_now = _split(kw)
    ev = read_stream(spark, source, "machine_events", **kw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _downtime_step(batch.sparkSession, batch, root, batch_id, lateness_us, drain=False)

    return _start(ev, "append", sink, checkpoint, available_now)


def drain_machine_downtime(spark: SparkSession, root: str) -> None:
    """At the end of a bounded replay: every remaining row is final; emit the rest."""
    last = latest_version(spark, f"{root}/meta")
    _downtime_step(spark, None, root, 0 if last is None else last + 1, 0, drain=True)


def machine_downtime_result(spark: SparkSession, root: str) -> DataFrame:
    """All intervals emitted, for each machine from its last correction on."""
    intervals = spark.read.parquet(f"{root}/intervals")
    if latest_version(spark, f"{root}/corrected") is None:
        return intervals.drop(VERSION)
    corrected = spark.read.schema(StructType([*_CORRECTED.fields, StructField(VERSION, LongType())])).parquet(f"{root}/corrected")
    since = corrected.groupBy("machine_id").agg(F.max(VERSION).alias("since"))
    found = intervals.join(since, "machine_id", "left").where(F.col("since").isNull() | (F.col(VERSION) >= F.col("since")))
    return found.drop("since", VERSION)


def machine_downtime_too_late(spark: SparkSession, root: str) -> DataFrame:
    """Rows that came later than the allowance, summed over all batches."""
    return read_all_versions_inferred(spark, f"{root}/too_late").agg(F.sum("too_late").alias("too_late"))


# ------------------------------------------------------ machine load 5 min

_LOAD = StructType(
    [
        StructField("machine_id", LongType()),
        StructField("slot", LongType()),
        StructField("rows", LongType()),
        StructField("cpu_used", schemas.TASK_USAGE["mean_cpu"].dataType),
        StructField("max_cpu", schemas.TASK_USAGE["max_cpu"].dataType),
    ]
)
_LOAD_META = StructType([StructField("latest_us", LongType())])


def machine_load_5min_batch(task_usage: DataFrame) -> DataFrame:
    """CPU load per machine and 5-minute slot over a whole table."""
    slot = F.floor(F.col("start_us") / F.lit(US_PER_5_MIN)).cast("long").alias("slot")
    return task_usage.groupBy("machine_id", slot).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("mean_cpu").alias("cpu_used"), F.max("max_cpu").alias("max_cpu")
    )


def _merge_load(parts: DataFrame) -> DataFrame:
    """Add up loads that cover different rows of the same machine and slot."""
    return parts.groupBy("machine_id", "slot").agg(
        F.sum("rows").alias("rows"), F.sum("cpu_used").alias("cpu_used"), F.max("max_cpu").alias("max_cpu")
    )


def _load_step(spark: SparkSession, batch: DataFrame | None, root: str, version: int, lateness_us: int) -> None:
    """Add a batch to the open slots and emit those that closed (all of them without a batch).

    A slot closes once the largest start seen is ``lateness_us`` past its end;
    only open slots are carried from batch to batch. Rows of a slot that
    closed earlier are emitted as a load of their own, which readers add to it.
    """
    meta = read_latest(spark, f"{root}/meta", _LOAD_META, before=version)
    latest = [meta.first()[0]] if meta is not None else []
    loads = read_latest(spark, f"{root}/open", _LOAD, before=version)
    loads = spark.createDataFrame([], _LOAD) if loads is None else loads
    if batch is not None:
        batch = machine_load_5min_batch(batch).persist()
        latest.append(batch.where(F.col("slot") < TIME_AFTER_TRACE // US_PER_5_MIN).agg(F.max("slot") * US_PER_5_MIN).first()[0])
        loads = _merge_load(loads.unionByName(batch))
    latest_us = max((v for v in latest if v is not None), default=0)
    closed = F.lit(True) if batch is None else (F.col("slot") + 1) * US_PER_5_MIN + lateness_us <= latest_us
    loads = loads.persist()
    write_version(loads.where(closed), f"{root}/slots", version)
    write_version(loads.where(~closed), f"{root}/open", version)
    write_version(spark.createDataFrame([(latest_us,)], _LOAD_META), f"{root}/meta", version)
    loads.unpersist()
    if batch is not None:
        batch.unpersist()


def start_machine_load_5min(
    spark: SparkSession, source: str, root: str, checkpoint: str, lateness_us: int = 12 * 3_600_000_000, **kw
) -> StreamingQuery:
    """Tumbling 5-minute CPU load per machine, each slot emitted when it closes and corrected by rows that come later."""
    kw, available_now = _split(kw)
    usage = read_stream(spark, source, "task_usage", **kw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _load_step(batch.sparkSession, batch, root, batch_id, lateness_us)

    return _start(usage, "append", sink, checkpoint, available_now)


def drain_machine_load_5min(spark: SparkSession, root: str) -> None:
    """At the end of a bounded replay: emit the slots still open."""
    last = latest_version(spark, f"{root}/meta")
    _load_step(spark, None, root, 0 if last is None else last + 1, 0)


def machine_load_5min_result(spark: SparkSession, root: str) -> DataFrame:
    """One row per machine and closed slot, corrections included."""
    return _merge_load(spark.read.schema(_LOAD).parquet(f"{root}/slots"))


# --------------------------------------------------------- eviction bursts

def eviction_bursts_batch(task_events: DataFrame, threshold: int = 3) -> DataFrame:
    ev = task_events.where(
        (F.col("event_type") == EVICT)
        & F.col("machine_id").isNotNull()
        & (F.col("time_us") > 0)
        & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
    ).distinct()
    ev = ev.withColumn("slot", F.floor(F.col("time_us") / F.lit(US_PER_5_MIN)).cast("long"))
    return (
        ev.groupBy("machine_id", "slot")
        .agg(F.count(F.lit(1)).alias("evictions"), F.count_distinct("job_id", "task_index").alias("tasks"))
        .where(F.col("evictions") >= threshold)
    )


def start_eviction_bursts(
    spark: SparkSession, source: str, out: str, checkpoint: str, threshold: int = 3, lateness: str = "3 hours", **kw
) -> StreamingQuery:
    """Alerts for machines with at least ``threshold`` task evictions in one 5-minute slot."""
    kw, available_now = _split(kw)
    ev = read_stream(spark, source, "task_events", **kw).where(
        (F.col("event_type") == EVICT)
        & F.col("machine_id").isNotNull()
        & (F.col("time_us") > 0)
        & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
    )
    ev = ev.withColumn("t", event_time("time_us")).withWatermark("t", lateness).dropDuplicatesWithinWatermark()
    agg = ev.groupBy("machine_id", F.window("t", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("evictions"),
        F.size(F.collect_set(F.struct("job_id", "task_index"))).cast("long").alias("tasks"),
    )
    alerts = agg.where(F.col("evictions") >= threshold).select(
        "machine_id",
        F.floor(F.unix_micros(F.col("w.start")) / F.lit(US_PER_5_MIN)).cast("long").alias("slot"),
        "evictions",
        "tasks",
    )
    return _start(alerts, "append", versioned_sink(out), checkpoint, available_now)


# ---------------------------------------------------- user submit sessions

SESSION_GAP_US = 1_800_000_000


def user_submit_sessions_batch(job_events: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions of each user's submissions over a whole table: a gap over ``gap_us`` starts a new one."""
    return user_submit_sessions(job_events, gap_us)


def start_user_submit_sessions(
    spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = "3 hours", **kw
) -> StreamingQuery:
    """Session windows over each user's submissions; a quiet spell over 30 minutes ends one."""
    kw, available_now = _split(kw)
    s = read_stream(spark, source, "job_events", **kw).where(
        (F.col("event_type") == SUBMIT) & (F.col("time_us") > 0) & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
    )
    s = s.withColumn("t", event_time("time_us")).withWatermark("t", lateness).dropDuplicatesWithinWatermark()
    # A session window covers [t, t + gap); one microsecond more keeps a gap of
    # exactly 30 minutes inside the session.
    agg = s.groupBy("user_name", F.session_window("t", "30 minutes 1 microsecond").alias("w")).agg(
        F.min("time_us").alias("session_start_us"),
        F.max("time_us").alias("session_end_us"),
        F.count(F.lit(1)).alias("submits"),
        F.size(F.collect_set("job_id")).cast("long").alias("jobs"),
    )
    return _start(agg.drop("w"), "append", versioned_sink(out), checkpoint, available_now)


def final_watermark_us(query: StreamingQuery) -> int | None:
    """The event-time watermark a finished query reached, in microseconds (None if none)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    from datetime import datetime, timezone

    t = datetime.strptime(mark.replace("Z", "+0000"), "%Y-%m-%dT%H:%M:%S.%f%z")
    return int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)


def drain_windows(spark: SparkSession, out: str, batch_result: DataFrame, keys) -> DataFrame:
    """Append the keys a bounded replay has not emitted (still waiting on the watermark).

    ``batch_result`` is the batch version of the job over the part of the
    input that can still hold such keys (for fixed slots: rows from one slot
    before the final watermark on); keys already emitted are left out.
    """
    emitted = read_all_versions_inferred(spark, out)
    rest = missing_keys(batch_result, emitted, keys)
    last = latest_version(spark, out)
    write_version(rest.select(*batch_result.columns), out, 0 if last is None else last + 1)
    return read_all_versions_inferred(spark, out)


# ---------------------------------------------------------- overdue tasks

_WAITING = StructType(
    [
        StructField("job_id", LongType()),
        StructField("task_index", schemas.TASK_EVENTS["task_index"].dataType),
        StructField("slot", LongType()),
        StructField("unanswered", ArrayType(LongType())),
        StructField("first_answer_us", LongType()),
        StructField("latest_us", LongType()),
        StructField(VERSION, LongType()),
    ]
)


def start_overdue_tasks(spark: SparkSession, source: str, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keeps track of which submissions of tasks wait for an answer, as task events arrive in any order.

    A submission is answered when its task is scheduled or ends. The state
    store has one small row per task and 5-minute slot with events: the
    submissions no event of the same slot answers, and the slot's first
    answer. Every batch writes the rows it changed. As an event may come
    arbitrarily late, rows never expire.
    """
    kw, available_now = _split(kw)
    ev = read_stream(spark, source, "task_events", **kw).where(
        (F.col("time_us") != F.lit(TIME_AFTER_TRACE)) & F.col("event_type").between(SUBMIT, UPDATE_RUNNING)
    )
    time, kind = F.col("time_us"), F.col("event_type")
    slots = ev.groupBy("job_id", "task_index", F.floor(time / F.lit(US_PER_5_MIN)).cast("long").alias("slot")).agg(
        F.collect_set(F.when((kind == SUBMIT) & (time > 0), time)).alias("submits"),
        F.max(F.when(kind == SCHEDULE, time)).alias("scheduled_us"),
        F.max(F.when(kind.isin(*ENDING_EVENTS), time)).alias("ended_us"),
        F.min(F.when((kind == SCHEDULE) | kind.isin(*ENDING_EVENTS), time)).alias("first_answer_us"),
        F.max(time).alias("latest_us"),
    )

    def waits(submit: F.Column) -> F.Column:
        # A task can be scheduled at the instant of its submission; an end at that instant belongs to the attempt before.
        scheduled = F.coalesce(F.col("scheduled_us") >= submit, F.lit(False))
        return ~(scheduled | F.coalesce(F.col("ended_us") > submit, F.lit(False)))

    rows = slots.withColumn("unanswered", F.filter("submits", waits)).select(*[f.name for f in _WAITING.fields if f.name != VERSION])
    return _start(rows, "update", versioned_sink(out), checkpoint, available_now)


def overdue_tasks_result(spark: SparkSession, out: str) -> DataFrame:
    """Submissions without an answer one measurement period (5 minutes) later, and when the answer came, if it did.

    A submission shows up once any event of the stream is that much later, and
    goes if a late event turns out to have answered it in time.
    """
    if latest_version(spark, out) is None:
        return spark.createDataFrame([], "job_id long, task_index int, submit_us long, answered_us long")
    written = spark.read.schema(_WAITING).parquet(out)
    now = written.agg(F.max("latest_us").alias("now_us"))
    slots = written.groupBy("job_id", "task_index", "slot").agg(
        F.max_by(F.struct("unanswered", "first_answer_us"), VERSION).alias("last")
    )
    later = Window.partitionBy("job_id", "task_index").orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    waiting = slots.withColumn("answered_us", F.min("last.first_answer_us").over(later)).select(
        "job_id", "task_index", F.explode("last.unanswered").alias("submit_us"), "answered_us"
    )
    overdue = F.col("answered_us").isNull() | (F.col("answered_us") - F.col("submit_us") > US_PER_5_MIN)
    passed = F.col("now_us") - F.col("submit_us") >= US_PER_5_MIN
    return waiting.where(overdue).join(F.broadcast(now), passed).drop("now_us")


# ----------------------------------------------------- streaming ingestion

def start_ingest_task_usage(
    spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet", **kw
) -> StreamingQuery:
    """Validate newly arriving usage shards and append them, exactly once, to the typed table."""
    kw, available_now = _split(kw)
    raw = read_stream(spark, source, "task_usage", fmt=fmt, **kw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag_rows(batch, "task_usage").write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/version={batch_id}")

    return _start(raw, "append", sink, checkpoint, available_now)


def ingested_usage(spark: SparkSession, out: str) -> DataFrame:
    names = [f.name for f in schemas.TASK_USAGE.fields]
    tagged = read_all_versions_inferred(spark, out)
    if tagged is None:
        return spark.createDataFrame([], schemas.TASK_USAGE)
    return tagged.where(F.col("outcome") == VALID).select(*[F.col(n).cast(schemas.TASK_USAGE[n].dataType) for n in names])


# ------------------------------------------------------- job state upsert

JOB_PARTITIONS = 64
_CURRENT = StructType([StructField("part", LongType()), StructField("written", LongType())])


def _current_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each partition of the state table (at most ``JOB_PARTITIONS``)."""
    current = read_latest(spark, f"{root}/current", _CURRENT, before)
    return {} if current is None else {r["part"]: r["written"] for r in current.collect()}


def _read_parts(spark: SparkSession, root: str, parts: dict[int, int]) -> DataFrame:
    schema = job_state_schema(spark)
    paths = [f"{root}/jobs/{VERSION}={written}/part={part}" for part, written in sorted(parts.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _upsert_job_state(batch: DataFrame, root: str, batch_id: int) -> None:
    """Merge a batch into the partitions that hold its jobs; the others stay as they are."""
    spark = batch.sparkSession
    part = F.pmod(F.xxhash64("job_id"), F.lit(JOB_PARTITIONS)).alias("part")
    changes = job_final_state_fold(batch).persist()
    current = _current_parts(spark, root, before=batch_id)
    touched = [r["part"] for r in changes.select(part).distinct().collect()]
    if touched:
        earlier = _read_parts(spark, root, {p: current[p] for p in touched if p in current})
        none = spark.createDataFrame([], schemas.JOB_EVENTS)
        merged = job_final_state_fold(none, changes.unionByName(earlier)).select("*", part)
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{root}/jobs/{VERSION}={batch_id}")
    changes.unpersist()
    current |= dict.fromkeys(touched, batch_id)
    write_version(spark.createDataFrame(list(current.items()), _CURRENT).coalesce(1), f"{root}/current", batch_id)


def start_job_state_upsert(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Upsert the state of every job after each batch of job events.

    The stored state per job is a set of mergeable extremes (earliest row,
    first SUBMIT, last deciding row), so late rows and any batch split give
    the same final table. The table is partitioned by a hash of job_id, and a
    batch rewrites only the partitions of its own jobs. It takes effect once
    all of them are written, so a repeated batch starts from the same state.
    """
    kw, available_now = _split(kw)
    ev = read_stream(spark, source, "job_events", **kw)
    return _start(ev, "append", lambda batch, batch_id: _upsert_job_state(batch, root, batch_id), checkpoint, available_now)


def job_state_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], schemas.JOB_EVENTS)
    return job_final_state_fold(empty, None).schema


def job_state_result(spark: SparkSession, root: str) -> DataFrame:
    return job_final_state_view(_read_parts(spark, root, _current_parts(spark, root)))
