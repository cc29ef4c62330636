"""Ready-made jobs: each takes a SparkSession and the folder holding the feed
tables (``log_events``, ``song_records``, ``log_lines``, ``song_files``,
``json_paths`` as parquet) and returns the job's result as a DataFrame.

Jobs that write tables create a fresh database in the session's warehouse and
return DataFrames over the stored tables.
"""
