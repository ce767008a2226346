"""roadpulse: road-congestion analytics on Spark.

Speed readings from monitored points become congestion scores, an archive
partitioned by date, a served JSON stream, dashboard indicators, road-graph
features and forecasting models.  Every job is a DataFrame, Structured
Streaming or MLlib plan; nothing passes whole tables through the driver.

Layout:

* ``sources``   - table readers, topic decoding, provider responses
* ``functions`` - column expressions (congestion, calendar, coordinates, JSON)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the jobs, each a function of ``(spark, root)``
* ``streaming`` - Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
