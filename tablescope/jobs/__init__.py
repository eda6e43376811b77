"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the standard
Parquet tables of ``data_dir`` and returns the report as a DataFrame.

They fix the parameters a dashboard or scheduled report uses; the operators
they call take those parameters as arguments for other uses.
"""
