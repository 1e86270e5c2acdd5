"""switchyard: contact-centre and service-desk analytics as Spark DataFrame jobs.

The package turns the raw tables a contact centre lands (telephony interval
counters, forecasts and schedules, uploaded workbooks, an outage log, a
service mailbox, tracker snapshots, a task run log and bot poll responses)
into marts, reports, triage outcomes and outgoing messages.

Layout:

* ``sources``   - declared schemas and readers (Parquet, JDBC, JSON, workbooks).
* ``functions`` - Column expressions (text, time and arithmetic helpers).
* ``operators`` - DataFrame-to-DataFrame building blocks and table writers.
* ``plans``     - the end-to-end jobs; each takes ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
