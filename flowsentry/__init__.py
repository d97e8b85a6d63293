"""flowsentry: network-flow intrusion analytics on Apache Spark.

Reads flow records from tables or message streams, turns them into
features, trains and compares MLlib classifiers, scores live traffic with
Structured Streaming, and answers monitoring questions over the stored
verdicts, with the same DataFrame functions for tables and streams.
"""

__version__ = "0.1.0"
