"""End-to-end jobs and the reports built on them. Functions named after a
report take ``(spark, tables_dir)`` and return a DataFrame."""
