"""Meeting-quality analytics on Spark.

The package turns the landed records of a video-meeting service (meeting listings, sign-ins,
per-minute quality samples and raw API response pages) into long tables, scores every quality
series against fixed thresholds, and reports per meeting occurrence whether audio or video
suffered, how badly, and on whose side.

Layout:

* ``functions``  column expressions (reading parsers, threshold rules, small text rules)
* ``sources``    readers and writers (Parquet tables, API pages, JSON archives, CSV)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      runnable jobs of ``(spark, data_dir)`` that read the tables and write results
* ``streaming``  Structured Streaming jobs for incremental landing
"""

__version__ = "0.1.2"
