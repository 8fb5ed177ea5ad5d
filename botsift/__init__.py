"""botsift: chat-dialog analytics and bot detection on Apache Spark.

The package is a set of DataFrame -> DataFrame functions plus a few jobs that
chain them and write their results:

* ``sources``   readers and writers (Parquet, CSV, JSON, ZIP archives, raw
                dialog dumps, JDBC, object stores, document stores)
* ``operators`` relational building blocks: message and label cleaning,
                participant documents, dialog statistics, text features,
                models, metrics and the run / model registry
* ``functions`` column expressions shared by the operators
* ``plans``     end-to-end jobs over a folder of tables (reports, training
                runs, sweeps, promotion, dataset loads and snapshots)
* ``streaming`` request validation, scoring and message logging as
                Structured Streaming queries
"""

__all__ = ["session"]
