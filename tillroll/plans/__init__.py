"""Runnable queries: functions of (spark, folder) that read the tables in a folder.

Also the publishing jobs (``jobs``), which write keyed tables and CSV files.
"""
