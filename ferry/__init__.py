"""ferry: snapshot and change-log replication of keyed tables on Spark.

The package replicates many keyed datasets to several replicas each. It takes
full snapshots and incremental change-log segments, mirrors segments to shared
folders, works out which segments each replica still lacks, applies them,
rotates the readable standby, purges old history and reports on shipments.
Everything is a DataFrame plan over built-in Spark operators.

Layout:

- ``sources``: typed readers for the control tables and raw change files.
- ``functions``: column expressions shared by the operators (name folding,
  artifact names, LIKE matching, time differences).
- ``operators``: DataFrame-to-DataFrame building blocks (validation, replay,
  history pairing, rotation, retention, audits, statistics).
- ``plans``: runnable jobs of the form ``job(spark, root, ...)`` that read the
  tables under ``root``, run one operator chain and, where the job changes
  state, write new table versions into a workspace.
- ``streaming``: Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
