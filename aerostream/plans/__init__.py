"""End-to-end jobs.

Every job takes a session and the folder that holds its input tables (one
parquet table per topic dump or document set) and returns the result as a
DataFrame; nothing is collected.  The building blocks live in ``sources``,
``operators`` and ``functions`` and work on streams as well.
"""
