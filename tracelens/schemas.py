"""Schemas of the trace tables and the codes used in them."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Time is integer microseconds from the trace start; 0 means "before the trace
# began" and the largest signed 64-bit value means "after it ended".
TIME_BEFORE_TRACE = 0
TIME_AFTER_TRACE = 9223372036854775807

US_PER_SECOND = 1_000_000
US_PER_5_MIN = 300_000_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8
# An attempt ends with one of these codes: EVICT, FAIL, FINISH, KILL, LOST.
ENDING_EVENTS = (EVICT, FAIL, FINISH, KILL, LOST)
# A task is disrupted by EVICT, FAIL, KILL or LOST.
DISRUPTING_EVENTS = (EVICT, FAIL, KILL, LOST)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MACHINE_EVENTS = _schema(
    ("time_us", LongType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("platform_id", StringType()),
    ("cpu", DoubleType()),
    ("memory", DoubleType()),
)

JOB_EVENTS = _schema(
    ("time_us", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("job_name", StringType()),
    ("logical_job_name", StringType()),
)

TASK_EVENTS = _schema(
    ("time_us", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("priority", IntegerType()),
    ("cpu_request", DoubleType()),
    ("ram_request", DoubleType()),
    ("disk_request", DoubleType()),
    ("different_machine", IntegerType()),
)

TASK_USAGE = _schema(
    ("start_us", LongType()),
    ("end_us", LongType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("mean_cpu", DoubleType()),
    ("canonical_mem", DoubleType()),
    ("assigned_mem", DoubleType()),
    ("unmapped_cache", DoubleType()),
    ("total_cache", DoubleType()),
    ("max_mem", DoubleType()),
    ("mean_disk_time", DoubleType()),
    ("mean_disk_space", DoubleType()),
    ("max_cpu", DoubleType()),
    ("max_disk_time", DoubleType()),
    ("cpi", DoubleType()),
    ("mai", DoubleType()),
    ("sample_portion", DoubleType()),
    ("agg_type", IntegerType()),
    ("sampled_cpu", DoubleType()),
)

MACHINE_META = _schema(
    ("machine_id", StringType()),
    ("time_s", LongType()),
    ("failure_domain_1", StringType()),
    ("failure_domain_2", StringType()),
    ("cpu_count", IntegerType()),
    ("memory_size", DoubleType()),
    ("status", StringType()),
)

TABLES = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
    "machine_meta": MACHINE_META,
}

# The column holding each table's time.
TIME_COLUMNS = {
    "machine_events": "time_us",
    "job_events": "time_us",
    "task_events": "time_us",
    "task_usage": "start_us",
    "machine_meta": "time_s",
}
