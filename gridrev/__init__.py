"""gridrev: revised interval readings on Spark.

Half-hourly intensity readings are polled many times and revised. This
package flattens raw poll responses into keyed reading messages, keeps every
reading in an append-only Bronze history, maintains the latest revision of
each window in a Silver table by incremental upsert, and computes the serving
and monitoring figures over them.  Every operator is a DataFrame or Column
function shared by batch and Structured Streaming jobs.
"""

__version__ = "0.1.0"
