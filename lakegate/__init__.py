"""lakegate: layered ingestion and data-quality gating on Spark.

Raw vendor deliveries (JSON Lines) are landed unchanged into append-only
"bronze" tables, refined into typed one-row-per-key "silver" tables, checked
(uniqueness, nulls, referential integrity, volume, cross-layer reconciliation),
every verdict is written to an audit log, and marts are published only when
the checks pass.

Sub-packages:

* ``sources``    reading and writing tables, deliveries and load history
* ``functions``  column expressions shared by the jobs (text parsing, money)
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``quality``    checks, verdicts, reconciliation, the audit log, reports
* ``plans``      end-to-end runs that chain the above with quality gates
* ``streaming``  Structured Streaming forms of landing, refinement and marts
* ``jobs``       one entry function per published job, ``(spark, root)``
"""

__version__ = "0.1.0"
