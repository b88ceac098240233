"""Whole jobs over a folder of landed tables, one function per report.

Every function takes ``(spark, folder)``; ``folder`` holds the landed
tables ``reported_events``, ``desired_events``, ``feed_lines`` and
``twin_store_dump`` as parquet.
"""
