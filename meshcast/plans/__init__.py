"""End-to-end jobs and reports.  Each public report takes ``(spark, data_dir)``."""
