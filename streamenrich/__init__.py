"""streamenrich: enrich message streams and tables with a lookup service, on Spark.

The package turns the parts of a stream-enrichment job into DataFrame operators that serve batch
backfills and Structured Streaming alike:

* ``sources`` reads and writes topic records (Kafka or stored tables) and other inputs.
* ``functions`` holds column expressions: payload and body decoding, texts, URLs.
* ``operators`` holds the DataFrame-to-DataFrame steps: decoding, lookups, classification,
  as-of joins, latest-value state, dimension tables, offsets and monitoring reports.
* ``plans`` composes operators into the jobs and reports, as functions of a tables folder.
* ``streaming`` runs the same plans as checkpointed streaming queries.
"""

__version__ = "0.1.0"
