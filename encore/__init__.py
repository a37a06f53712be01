"""encore: Spark-native jobs for listening logs, audio features, genre models and recommenders.

The package is organised by role:

* ``encore.sources``   – readers for the raw delivered tables and raw file formats.
* ``encore.functions`` – column expressions shared by operators (hashing, parsing, ranking).
* ``encore.operators`` – ``DataFrame -> DataFrame`` building blocks (cleaning, profiling,
  features, sampling, metrics, models, recommendation).
* ``encore.plans``     – end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``encore.streaming`` – incremental and streaming maintenance of the interaction tables.
"""

__version__ = "0.1.0"
