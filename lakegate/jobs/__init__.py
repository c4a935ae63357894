"""Published jobs, one function per job.

Every job takes ``(spark, root)``: the session and the folder holding the
stored feeds (``<root>/<table>.parquet``).  Jobs that publish a table write it
to a fresh folder under the shared checkpoint root and return the stored table
read back, so the returned DataFrame no longer carries the job's lineage.
"""
