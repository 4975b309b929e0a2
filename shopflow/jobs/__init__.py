"""Runnable jobs: each takes ``(spark, folder)``, reads the tables it needs from the folder of
Parquet tables and returns a lazy DataFrame (writing jobs return what they wrote, read back)."""
