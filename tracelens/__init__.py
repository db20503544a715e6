"""tracelens: Spark analytics over compute-cluster traces.

The package turns the machine, job, task and resource-usage logs of a cluster
trace into typed DataFrames and answers operational questions about them:
how capacity is distributed and lost to downtime, how evictions vary by
scheduling class, how jobs spread over machines, how requests compare with
actual use, and how load relates to task events.

Layout:

* ``sources``   readers for raw text shards and stored tables, validation with
  quarantine, shard compaction;
* ``functions`` reusable column-level building blocks (histograms, Pearson
  correlation, interval joins, repeat collapsing, chart series);
* ``operators`` the analyses, pure ``DataFrame -> DataFrame`` functions;
* ``streaming`` Structured Streaming versions of the incremental jobs;
* ``plans``     path-level jobs that read stored tables and run one analysis,
  plus the command-line runner.
"""

__version__ = "0.1.0"
