"""One job per analysis: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored trace tables it needs from ``tables_dir`` (see
``tracelens.sources.tables``) and returns the analysis result as a DataFrame.
Most are lazy. User shares, approximate distinct counts, graphs and models run
Spark jobs while they are built, for intermediate results that are read more
than once. Jobs that persist state (ingestion, compaction, upserts, streams)
write under the session's shared checkpoint folder and return the table they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.functions.charts import line_series, scatter_points
from tracelens.operators import (
    approx,
    archive,
    attempt_usage,
    demand,
    evictions,
    graph,
    lifecycle,
    machines,
    meta,
    models,
    neighbours,
    quality,
    scheduling,
    usage,
    windows,
)
from tracelens.plans.state import upsert_machine_state
from tracelens.schemas import TABLES
from tracelens.session import fresh_work_dir
from tracelens.sources.compact import compact_shards
from tracelens.sources.ingest import ingest_table
from tracelens.sources.tables import read_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- machines

def machine_cpu_capacity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines per CPU-capacity bin (five bins over 0..1)."""
    return machines.capacity_histogram(_t(spark, tables_dir, "machine_events"))


def capacity_bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered series behind the machine capacity bar chart."""
    return machines.capacity_bar_series(machine_cpu_capacity_histogram(spark, tables_dir))


def maintenance_downtime_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals in which a machine was away before an ADD brought it back."""
    return machines.downtime_intervals(_t(spark, tables_dir, "machine_events"))


def capacity_lost_to_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of CPU capacity lost while machines were away for maintenance."""
    return machines.capacity_lost(_t(spark, tables_dir, "machine_events"))


def cluster_capacity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines up and cluster CPU and memory capacity at every hour."""
    return machines.capacity_timeline(_t(spark, tables_dir, "machine_events"))


def machine_uptime_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each continuous period during which a machine was in the cluster."""
    return machines.uptime_sessions(_t(spark, tables_dir, "machine_events"))


def downtime_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance downtime and lost CPU capacity per machine platform."""
    return machines.downtime_by_platform(_t(spark, tables_dir, "machine_events"))


def platform_capacity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines, CPU and memory per machine platform."""
    return machines.platform_capacity_summary(_t(spark, tables_dir, "machine_events"))


# -------------------------------------------------------------- scheduling

def job_events_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job event rows and distinct jobs per scheduling class."""
    return scheduling.events_by_class(_t(spark, tables_dir, "job_events"), ["job_id"], "jobs")


def task_events_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task event rows and distinct tasks per scheduling class."""
    return scheduling.events_by_class(_t(spark, tables_dir, "task_events"), ["job_id", "task_index"], "tasks")


def job_eviction_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of job event rows that are evictions, per scheduling class."""
    return scheduling.eviction_rate_by_class(_t(spark, tables_dir, "job_events"))


def task_eviction_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of task event rows that are evictions, per scheduling class."""
    return scheduling.eviction_rate_by_class(_t(spark, tables_dir, "task_events"))


def job_machine_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: distinct tasks and machines its task events fall on."""
    return scheduling.job_machine_spread(_t(spark, tables_dir, "task_events"))


def job_spread_first_twenty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty smallest job ids with their task and machine counts."""
    return scheduling.first_jobs(job_machine_spread(spark, tables_dir), 20)


def multi_machine_job_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of jobs, and of multi-task jobs, spread over several machines."""
    return scheduling.multi_machine_job_share(job_machine_spread(spark, tables_dir))


def task_disruption_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks ever evicted, failed, killed or lost, out of all tasks."""
    return scheduling.task_disruption_rate(_t(spark, tables_dir, "task_events"))


def finished_task_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks that finished without ever being disrupted."""
    return scheduling.finished_task_share(_t(spark, tables_dir, "task_events"))


def evicted_share_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, the share of jobs and of tasks ever evicted."""
    return scheduling.evicted_share_by_class(_t(spark, tables_dir, "job_events"), _t(spark, tables_dir, "task_events"))


def eviction_rate_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priority: tasks ever evicted and evictions per event row."""
    return scheduling.eviction_rate_by_priority(_t(spark, tables_dir, "task_events"))


def tasks_per_job_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many jobs have each number of tasks."""
    return scheduling.tasks_per_job_histogram(_t(spark, tables_dir, "task_events"))


def task_resubmission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, how often it was submitted, scheduled, evicted, failed, killed or lost."""
    return scheduling.task_resubmission_counts(_t(spark, tables_dir, "task_events"))


def task_event_mix_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task event rows per class, one column per event kind."""
    return scheduling.task_event_mix_by_class(_t(spark, tables_dir, "task_events"))


def eviction_share_by_job_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tasks ever evicted, by job size bucket."""
    return scheduling.eviction_share_by_job_size(_t(spark, tables_dir, "task_events"))


def daily_eviction_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task evictions per day, one column per scheduling class."""
    return scheduling.daily_eviction_pivot(_t(spark, tables_dir, "task_events"))


# --------------------------------------------------------------- lifecycle

def task_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's scheduling attempts and how they ended."""
    return lifecycle.task_attempts(_t(spark, tables_dir, "task_events"))


def task_scheduling_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait between submission and scheduling, per attempt."""
    return lifecycle.task_scheduling_delay(_t(spark, tables_dir, "task_events"))


def scheduling_delay_percentiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact p50/p90/p99 scheduling delay per class."""
    return lifecycle.scheduling_delay_percentiles(task_scheduling_delay(spark, tables_dir))


def task_runtime_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long attempts run before each kind of ending."""
    return lifecycle.task_runtime_by_outcome(task_attempts(spark, tables_dir))


def job_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: submission, and how and when it ended."""
    return lifecycle.job_final_state(_t(spark, tables_dir, "job_events"))


def user_submit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's job submissions cut into sessions by quiet spells over 30 minutes."""
    return lifecycle.user_submit_sessions(_t(spark, tables_dir, "job_events"))


def job_makespan_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-to-finish time of finished jobs per class."""
    return lifecycle.job_makespan_by_class(job_final_state(spark, tables_dir))


def logical_job_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of recurring jobs that share a logical name."""
    job_events = _t(spark, tables_dir, "job_events")
    return lifecycle.logical_job_recurrence(job_events, lifecycle.job_final_state(job_events))


def distinct_machine_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-machine jobs with two tasks on one machine at once."""
    return lifecycle.distinct_machine_violations(_t(spark, tables_dir, "task_events"))


def hourly_allocation_vs_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU requested by running attempts against available capacity, per hour."""
    attempts = lifecycle.attempts_detail(_t(spark, tables_dir, "task_events"))
    timeline = cluster_capacity_timeline(spark, tables_dir)
    return lifecycle.hourly_allocation(attempts, timeline)


# ------------------------------------------------------------------- usage

def task_request_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, mean requested CPU and memory."""
    return usage.task_request_profile(_t(spark, tables_dir, "task_events"))


def task_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, mean measured CPU and memory use."""
    return usage.task_usage_profile(_t(spark, tables_dir, "task_usage"))


def request_vs_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's mean request beside its mean use."""
    return usage.request_vs_usage(_t(spark, tables_dir, "task_events"), _t(spark, tables_dir, "task_usage"))


def cpu_memory_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson coefficients of CPU and memory use over usage rows."""
    return usage.cpu_memory_correlation(_t(spark, tables_dir, "task_usage"))


REQUEST_USAGE_SERIES = (
    ("cpu_mean", "avg_cpu_request", "avg_mean_cpu"),
    ("cpu_max", "avg_cpu_request", "avg_max_cpu"),
    ("ram_assigned", "avg_ram_request", "avg_assigned_mem"),
    ("ram_max", "avg_ram_request", "avg_max_mem"),
)
CPU_MEMORY_SERIES = (
    ("mean", "avg_mean_cpu", "avg_assigned_mem"),
    ("max", "avg_max_cpu", "avg_max_mem"),
)


def request_usage_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable bounded point sets for the request-versus-use scatter plots."""
    return scatter_points(request_vs_usage(spark, tables_dir), REQUEST_USAGE_SERIES)


def cpu_memory_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable bounded point sets for the per-task CPU-versus-memory scatter plots."""
    return scatter_points(task_usage_profile(spark, tables_dir), CPU_MEMORY_SERIES)


def user_cpu_usage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU core-seconds per user and share of the total."""
    return usage.user_cpu_usage_share(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def job_resource_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, the resources its tasks consumed."""
    return usage.job_resource_usage(_t(spark, tables_dir, "task_usage"))


def machine_window_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and 5-minute slot, CPU used against capacity."""
    return usage.machine_window_utilization(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "machine_events"))


def overcommitted_machine_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine slots whose tasks used more CPU than the machine has."""
    return usage.overcommitted_machine_slots(machine_window_utilization(spark, tables_dir))


def top_machines_by_daily_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten machines with the most CPU use on each day."""
    return usage.top_machines_by_daily_cpu(_t(spark, tables_dir, "task_usage"))


def memory_overuse_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose peak memory exceeded their request."""
    return usage.memory_overuse_tasks(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def cpi_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cycles and memory accesses per instruction, per machine."""
    return usage.cpi_by_machine(_t(spark, tables_dir, "task_usage"))


def usage_rollup_by_class_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU core-seconds by class and priority with subtotals and total."""
    return usage.usage_rollup_by_class_priority(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def hourly_cluster_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average CPU cores in use per hour."""
    return usage.hourly_cluster_usage(_t(spark, tables_dir, "task_usage"))


def usage_gaps_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each task's usage record."""
    return usage.usage_gaps_per_task(_t(spark, tables_dir, "task_usage"))


def request_slack_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused requested CPU and memory per class."""
    task_events = _t(spark, tables_dir, "task_events")
    rvu = usage.request_vs_usage(task_events, _t(spark, tables_dir, "task_usage"))
    return usage.request_slack_by_class(rvu, task_events)


# ----------------------------------------------------------------- windows

def window_event_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine window: events inside it and its mean peaks."""
    return windows.window_event_load(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def usage_by_event_count(spark: SparkSession, tables_dir: str, by: str = "joined_rows") -> DataFrame:
    """Mean window peaks grouped by the number of events a window holds."""
    return windows.usage_by_event_count(window_event_load(spark, tables_dir), by)


def event_load_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered series behind the two line plots of peaks against event count."""
    return line_series(usage_by_event_count(spark, tables_dir), "event_count", ["avg_max_cpu", "avg_max_mem"])


def peak_usage_eviction_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of window CPU peaks with evictions, over all windows."""
    return windows.peak_usage_eviction_correlation(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def usage_event_interval_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage row paired with each task event inside its period on its machine."""
    return windows.usage_event_interval_pairs(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


# -------------------------------------------------------------- machine meta

def meta_cpu_count_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of core counts in the second machine table."""
    return meta.cpu_count_density(_t(spark, tables_dir, "machine_meta"))


def meta_memory_size_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of memory sizes in the second machine table."""
    return meta.memory_size_density(_t(spark, tables_dir, "machine_meta"))


def machine_mean_cores_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average cores and memory per distinct machine of the second table."""
    return meta.machine_mean_cores_memory(_t(spark, tables_dir, "machine_meta"))


def failure_domain_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cores and memory per failure domain of the second table."""
    return meta.failure_domain_capacity(_t(spark, tables_dir, "machine_meta"))


# ----------------------------------------------------------------- quality

def dedupe_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task events with exact repeats collapsed and a copy count."""
    return quality.collapse_repeats(_t(spark, tables_dir, "task_events"))


def trace_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, repeats and unusual times of every trace table."""
    return quality.trace_quality_report({name: _t(spark, tables_dir, name) for name in TABLES})


# ------------------------------------------------- loading and stored state

def _ingest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    out = fresh_work_dir(spark, f"ingest/{table}")
    return ingest_table(spark, _t(spark, tables_dir, table), table, out)


def ingest_machine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate machine events into a typed table; rejected rows go to the quarantine."""
    return _ingest(spark, tables_dir, "machine_events")


def ingest_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate job events into a typed table; rejected rows go to the quarantine."""
    return _ingest(spark, tables_dir, "job_events")


def ingest_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate task events into a typed table; rejected rows go to the quarantine."""
    return _ingest(spark, tables_dir, "task_events")


def ingest_task_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate task usage into a typed table; rejected rows go to the quarantine."""
    return _ingest(spark, tables_dir, "task_usage")


def ingest_machine_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the second machine table, with a clean status, into a typed table."""
    return _ingest(spark, tables_dir, "machine_meta")


def compact_trace_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the shards of the usage table into one columnar table."""
    work = fresh_work_dir(spark, "compact/task_usage")
    compacted, _report = compact_shards(
        spark, "task_usage", table_path(tables_dir, "task_usage"), f"{work}/table", fmt="parquet",
        report_out=f"{work}/rows_per_shard",
    )
    return compacted


def machine_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the machine events into a stored current-state table of machines."""
    root = fresh_work_dir(spark, "machine_state")
    return upsert_machine_state(spark, _t(spark, tables_dir, "machine_events"), root)


def run_named_analysis(spark: SparkSession, tables_dir: str, name: str = "capacity_lost_to_maintenance") -> DataFrame:
    """Run one named analysis and write its result under the checkpoint folder."""
    from tracelens.plans.runner import run_named_analysis as run

    return run(spark, name, tables_dir, fresh_work_dir(spark, f"results/{name}"))


# ------------------------------------------------------------- approximate

def approx_distinct_tasks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tasks and jobs per user (exact for small users)."""
    return approx.approx_distinct_tasks_per_user(_t(spark, tables_dir, "task_events"))


def approx_usage_quantiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of per-row CPU use per class."""
    return approx.approx_usage_quantiles_by_class(_t(spark, tables_dir, "task_usage"), _t(spark, tables_dir, "task_events"))


def approx_heavy_jobs_by_usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs that dominate the usage log, with their row counts."""
    return approx.heavy_jobs_by_usage_rows(_t(spark, tables_dir, "task_usage"))


def sampled_cpu_memory_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU-memory correlations from a repeatable 1% sample of usage rows."""
    return approx.sampled_cpu_memory_correlation(_t(spark, tables_dir, "task_usage"))


# ------------------------------------------------------------------ graphs

def colocation_job_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of jobs linked by sharing machines."""
    return graph.colocation_components(_t(spark, tables_dir, "task_usage"))


def machine_failure_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs touched, directly or through shared machines, by machine removals."""
    return graph.failure_propagation(_t(spark, tables_dir, "machine_events"), _t(spark, tables_dir, "task_usage"))


# ------------------------------------------------------------------ models

def usage_from_request_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of mean CPU use on requested CPU over tasks."""
    return models.usage_from_request_regression(request_vs_usage(spark, tables_dir))


def eviction_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of attempt eviction, reported on held-out tasks."""
    return models.eviction_risk_classifier(_t(spark, tables_dir, "task_events"), _t(spark, tables_dir, "task_usage"))


def machine_load_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines clustered by their daily CPU and memory profile."""
    return models.machine_load_profile_clusters(_t(spark, tables_dir, "task_usage"))


def task_usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour CPU forecast per machine from its recent hours."""
    return models.task_usage_forecast(_t(spark, tables_dir, "task_usage"))


def schedules_on_absent_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task placements onto machines that were not up at that moment."""
    return quality.schedules_on_absent_machines(_t(spark, tables_dir, "task_events"), _t(spark, tables_dir, "machine_events"))


def trace_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely the trace's tables refer to each other."""
    names = ("machine_events", "job_events", "task_events", "task_usage")
    return quality.trace_link_coverage({name: _t(spark, tables_dir, name) for name in names})


# ------------------------------------------------------- demand and trouble

def user_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most tasks, CPU and memory each user had running at one moment."""
    return demand.user_peak_demand(_t(spark, tables_dir, "task_events"))


def recurring_job_request_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory that past runs of recurring jobs suggest requesting."""
    return demand.recurring_job_request_advice(*[_t(spark, tables_dir, name) for name in ("job_events", "task_events", "task_usage")])


def cpu_spent_by_attempt_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU work by how the attempt that did it ended, per class."""
    return attempt_usage.cpu_spent_by_attempt_outcome(_t(spark, tables_dir, "task_usage"), task_attempts(spark, tables_dir))


def attempt_memory_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast and how steadily each attempt's memory grows."""
    return attempt_usage.attempt_memory_growth(_t(spark, tables_dir, "task_usage"), task_attempts(spark, tables_dir))


def eviction_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What can explain every task eviction: a removed machine, a more important task or overcommitted CPU."""
    slots = overcommitted_machine_slots(spark, tables_dir)
    return evictions.eviction_causes(_t(spark, tables_dir, "task_events"), _t(spark, tables_dir, "machine_events"), slots)


def eviction_recovery_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether, how soon and where evicted tasks run again, per class."""
    return evictions.eviction_recovery_by_class(task_attempts(spark, tables_dir))


def failure_prone_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per machine against those that its mix of tasks explains."""
    return evictions.failure_prone_machines(task_attempts(spark, tables_dir))


def noisy_neighbour_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much slower other jobs run beside each job."""
    return neighbours.noisy_neighbour_jobs(_t(spark, tables_dir, "task_usage"))


# ----------------------------------------------------------- derived tables

def task_usage_hourly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes hourly usage per task, stored by day, and returns it."""
    path = fresh_work_dir(spark, "hourly_usage")
    archive.write_hourly_archive(_t(spark, tables_dir, "task_usage"), path)
    written = archive.task_usage_hourly(_t(spark, tables_dir, "task_usage")).schema
    columns = [*archive.HOURLY, "day", "measured_us", "cpu_core_seconds", "mem_seconds", "peak_cpu", "peak_mem"]
    return spark.read.schema(written).parquet(path).select(*columns)


def task_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one row per task with what all logs say about it, and returns it."""
    path = fresh_work_dir(spark, "task_history")
    archive.task_history(*[_t(spark, tables_dir, name) for name in ("job_events", "task_events", "task_usage")]).write.parquet(path)
    return spark.read.parquet(path)
