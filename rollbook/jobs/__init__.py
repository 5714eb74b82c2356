"""Built-in jobs that run on a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Jobs never modify their input.
"""

# Fixed load timestamp for the rows these jobs load, so that results are reproducible.
FIXED_TIMESTAMP = "2026-01-01T00:00:00+00:00"
