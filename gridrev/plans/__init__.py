"""Jobs: each reads the tables in a folder and returns the result as a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``: ``poll_payloads``, ``topic_messages``,
``bronze_readings`` and ``window_state``.  Jobs that maintain tables write
them under the session's shared checkpoint folder and return what they
wrote.
"""
