"""Spark DataFrame jobs for incident-log analytics, wide-file extraction and
binary classification.

Sub-packages:

* ``sources``   -- reading and writing tables, CSV folders and the wide file.
* ``functions`` -- column expressions shared by many jobs (time parsing,
  keyed random draws, text normalisation).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- complete jobs over a folder of input tables.
* ``streaming`` -- the incident jobs as Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
