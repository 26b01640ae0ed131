"""tidecast: event analytics on Spark.

Batch and streaming jobs for an event-driven shop and game platform:
dimension enrichment (preloaded, refreshed, looked-up, changelog-fed and
as-of joins), windowed metrics (PV/UV, sliding counts, top-N, late data),
per-key sequences (purchase paths, order matching, count windows,
patterns), change-data-capture and tracking-event ingestion with keyed
upserts, and batch jobs (word counts, ID-number validation, k-means).

Every job is a function from DataFrames to DataFrames built from Spark
SQL expressions, so Catalyst prunes, pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
