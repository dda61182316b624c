"""End-to-end jobs and reports. Each report is a function of ``(spark, tables_dir)``."""
