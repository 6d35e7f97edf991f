"""End-to-end jobs, one module per data set.

Every job function takes ``(spark, tables_dir, **parameters)``: it opens the
raw tables of the data folder ``tables_dir`` and returns a lazy DataFrame (jobs
that write files or catalog tables perform those writes and return the rows
read back).
"""
