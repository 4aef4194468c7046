"""Layer jobs (bronze, silver, gold), the batch run, dashboards and audits.

Functions named after a query take ``(spark, folder)``: the folder holds
the source deliveries as ``<table>.parquet`` files. Queries that must
store a table write it under a fresh folder inside the session's shared
``spark.checkpoint.dir`` and return the stored rows.
"""
