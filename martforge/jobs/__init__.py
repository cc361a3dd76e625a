"""Runnable jobs.  Each takes ``(spark, tables_dir)``: a session and a folder
holding the raw Parquet tables, one per name.  Jobs with side effects work in
a fresh catalog schema (see ``martforge.sources.catalog``) and return what
they stored, read back."""
