"""Jobs over a folder of parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs (``policies``,
``policy_feed``, ``policy_scores``) and returns a lazy DataFrame. Modules that
have an exact SQL statement of a result keep it next to the job as a
``*_SQL`` constant, written for DuckDB over views named like the tables.
"""
