"""strata: layered literacy-assessment analytics on Apache Spark.

The package turns yearly raw deliveries of a reading assessment into
clean, enriched and aggregated tables (bronze, silver and gold layers),
answers dashboard and data-quality questions over them, and ingests
measurement events incrementally with Structured Streaming.

Sub-packages:

* ``sources``   - reading deliveries, schema unification, table storage.
* ``functions`` - column expressions (exact rounding, labels, text).
* ``operators`` - generic DataFrame -> DataFrame building blocks.
* ``plans``     - the layer jobs and the named queries built from them.
* ``streaming`` - event shaping and checkpointed incremental ingestion.
"""

__version__ = "0.1.0"
