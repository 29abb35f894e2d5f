"""aerostream: flight-operations and keyed-stream analytics on Spark.

Every job is a function over DataFrames and Columns, so the same logic serves
a bounded table (a topic dump, a landing folder) and an unbounded stream.

Sub-packages
------------
functions  Column expressions: text splitting, time formatting, JSON codecs.
sources    Readers that turn topic dumps, landing files and stored documents
           into typed DataFrames.
operators  Reusable relational steps: latest-per-key, windowed joins,
           positions in a seeded order, flight rules.
sinks      Writers: JSON messages, keyed partitions, changelogs, atomic sets.
streaming  Structured Streaming jobs with state, restart safety and progress.
plans      End-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
