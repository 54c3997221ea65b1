"""Ready-made jobs over a folder of Parquet tables.

Each public job takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.  Jobs that write
(tables, ledgers, sinks) do so under a fresh folder of the session's work root
and return what they wrote.
"""
