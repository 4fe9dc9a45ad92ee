"""Spark-native analytics for an employer-sponsored learning programme.

``learnledger.plans`` holds the jobs (functions of a SparkSession and a folder of
source tables), ``learnledger.operators`` the DataFrame operators they are built from,
``learnledger.functions`` the column expressions, ``learnledger.sources`` readers,
connectors and versioned storage, and ``learnledger.streaming`` the feed jobs.
"""

__version__ = "0.1.0"
