"""pairlens: paired evaluation analytics on Spark.

A base model and treated variants of it answer the same prompts; each answer
is graded. pairlens turns the graded response logs into the statistics used to
decide whether a treated variant makes more errors than its base, and under
which prompt conditions:

* ``pairlens.sources``    table readers, response-file ingest and sinks
* ``pairlens.functions``  column expressions (cleaning, classification, tests)
* ``pairlens.operators``  DataFrame-to-DataFrame building blocks
* ``pairlens.plans``      the named jobs and reports built from the operators
* ``pairlens.streaming``  incremental versions of the jobs over a growing log

Every function takes DataFrames (or a table root) and returns DataFrames, so
the heavy work stays on Spark executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
