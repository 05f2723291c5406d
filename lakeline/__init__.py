"""lakeline: a lakehouse analytics library on PySpark.

It turns TPC-H style order, customer, supplier and part tables into staging
views and six business marts, stores and merges pipeline run results, follows
ingestion status, keeps a relation catalog and its lineage in sync, and routes
container log events into daily indices. Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans the work.
"""

__version__ = "0.1.0"
