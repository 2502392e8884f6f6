"""Predefined queries, each a function of ``(spark, sf_dir)`` that returns a DataFrame.

``sf_dir`` is a directory with the Parquet tables ``train_log``, ``score_log``, ``log_lines`` and
``shadow_scores``. Queries that write files use a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching query module.
"""
