"""scorebook: an assessment-results mart on Apache Spark.

The package loads learning modules, learners, assessments and assessment
results into a small snowflake schema through re-runnable, insert-only,
batch-ordered loads, checks the mart's keys and value rules as distributed
jobs, and reports scores and pass rates per module, learner, assessment and
topic. Everything is expressed with DataFrame operations so that Catalyst and
adaptive query execution plan the joins, shuffles and aggregations.

Sub-packages:

* ``sources``   – table specs, readers for mart and staged tables, the store.
* ``functions`` – column expressions: exact decimal measures and value rules.
* ``operators`` – reusable DataFrame operators: key resolution, dense ids,
  integrity checks, quarantine, batch replay, skew-safe ranks and quantiles.
* ``plans``     – the jobs: reports, audits, loads, refresh, analytics.
* ``streaming`` – Structured Streaming versions of the result load,
  validation and module KPIs.
"""

__version__ = "0.1.0"
