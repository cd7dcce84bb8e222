"""Payment-operations analytics and audit governance as Spark DataFrame jobs.

Packages:

* ``sources``   -- declared table schemas, the raw audit log, report and export files.
* ``functions`` -- column expressions: time parsing, percentages, masking, redaction.
* ``operators`` -- DataFrame -> DataFrame jobs over payments, tickets, workflow runs,
  audit events, policy and tool requests.
* ``plans``     -- multi-step pipelines that write tickets, reports, exports and audit
  events, and the one-row operations overview.
* ``streaming`` -- Structured Streaming versions of the stateful jobs.

Every job comes in two forms: an operator over DataFrames, and a ``*_job(spark, folder)``
function that reads the tables from a folder of Parquet files and runs it.
"""

__version__ = "0.1.0"
