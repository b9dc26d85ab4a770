"""lendlake: library-consortium analytics on Apache Spark.

Snapshot, lending and collection-analysis feeds, catalogue jobs over MARCXML,
57 operational reports, and log and telemetry checks (batch and streaming),
each a function of a Spark session and a tables location returning a
DataFrame. See the README for the layout and how to run the jobs.
"""
