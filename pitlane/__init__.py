"""pitlane: race-car telemetry ingest and analytics on Apache Spark.

The package resolves races from a timing catalog, cuts each session into
fixed-width time chunks, fetches and stores the chunks that are not yet
stored, and profiles and analyses the stored car samples. Every operator
takes and returns Spark DataFrames, so the same plan serves one race or
many seasons.
"""

__version__ = "0.1.0"
