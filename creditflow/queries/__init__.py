"""Entry points for all jobs and reports, each with the signature ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables described in ``creditflow.sources.archive``. Jobs write their
output to a scratch folder that exists for the lifetime of the Spark application; use ``creditflow.plans``
or ``creditflow.streaming`` directly to choose the output location.

The ``*_sql`` modules contain independent DuckDB reference queries that the tests compare results against.
"""
