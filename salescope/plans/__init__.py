"""Runnable jobs: each reads the tables of a table folder and composes operators.

Every job is a function `(spark, tables_dir) -> DataFrame`. Where a job's
result can also be stated in plain SQL over the stored tables, the SQL sits
beside it as a constant named `<JOB>_SQL`, used to cross-check the job.
"""
