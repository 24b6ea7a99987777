"""End-to-end jobs.  Every ``name(spark, tables_dir)`` function reads the landing
tables under ``tables_dir`` and returns its result as a DataFrame; jobs that
write files take explicit input and output paths."""
