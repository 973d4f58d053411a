"""sensekit: behavioural features from phone and wearable sensor logs, on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``sensekit.sources``   read raw tables, attach participants, flatten tracker JSON, write outputs
* ``sensekit.functions`` shared column expressions and sequence helpers (neighbours, islands)
* ``sensekit.operators`` time zones, time segments, episodes and feature families
* ``sensekit.plans``     whole jobs that read a folder of tables and return a result
* ``sensekit.streaming`` incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
