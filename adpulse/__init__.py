"""adpulse: ad-click and message-stream analytics on Apache Spark.

The package turns landed click-log messages into typed clicks, cuts off abusive
users with a feedback-loop blacklist, keeps daily counters per user, area, city
and ad, and reports each ad's per-minute trend over a sliding window of
micro-batches.  The same DataFrame functions run on stored tables (backfill,
audit) and inside Structured Streaming ``foreachBatch`` callbacks (live).

Layout:

- ``functions``: column expressions (UTF-8 decoding, click-line parsing, time
  labels, Java-compatible tokenising, weighted assignment).
- ``sources`` / ``sinks``: files, JDBC, Kafka options, line streams, console and
  per-partition writers.
- ``operators``: DataFrame -> DataFrame building blocks (counts, blacklist,
  counters, trend, offsets, words).
- ``plans``: whole jobs composed from the operators, in table form.
- ``streaming``: the same jobs as Structured Streaming queries with state kept
  in partitioned tables under ``spark.checkpoint.dir``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
