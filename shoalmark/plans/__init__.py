"""End-to-end jobs that read the tables in ``data_dir`` and return a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under the
cluster's ``spark.checkpoint.dir``. Each module has a matching ``<module>_sql`` with reference SQL
queries that the tests use to verify the job results.
"""
