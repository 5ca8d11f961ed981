"""changefeed: turn database change feeds into business events with Spark.

The package reads captured table changes (raw topic records carrying JSON,
typed change envelopes, framed Avro events), decodes them against fixed
schemas, keeps the latest state per key, enriches each card event with the
proposal in force when it arrived, and routes the resulting client events by
product. Every operator is a function from DataFrames to a DataFrame, usable
in batch and, where noted, in Structured Streaming.

Subpackages:

* ``sources``    -- table and topic readers, JSON and Avro decoding/encoding,
                    snapshot envelopes.
* ``functions``  -- column expressions (case-insensitive matching, check digits).
* ``operators``  -- relational building blocks (unwrapping, skew-safe
                    per-key scans, the point-in-time lookup join, sketches,
                    graph components).
* ``plans``      -- the named jobs and reports, each a function of
                    ``(spark, tables_dir)``.
* ``streaming``  -- continuous versions of the jobs with checkpointed state.
"""

__version__ = "0.1.0"
