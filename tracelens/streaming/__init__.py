"""Structured Streaming versions of the incremental trace jobs.

Every job takes a source path (a folder of shards or a glob), an output root
and a checkpoint location. Progress lives in the checkpoint, and each
micro-batch writes its output as version ``N`` of a versioned table (``N``
being the batch id). A batch replayed after a stop therefore overwrites
exactly what its first attempt wrote: nothing is lost and nothing counted
twice.

``run_to_end`` drives a job over all data currently available
(``availableNow``). Jobs that emit event-time windows only once final also
have a ``drain`` step: at the end of a bounded replay the watermark never
passes the last windows, so the drain emits exactly the keys the stream has
not emitted yet.
"""
