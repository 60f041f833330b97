"""End-to-end jobs: each reads the given tables from a folder and returns its result.

Every job is a function ``job(spark, root)`` where ``root`` is the folder that
holds the input Parquet tables (``accepted_loans``, ``rejected_applications``,
``column_catalog``, ``feature_lists``).
"""
