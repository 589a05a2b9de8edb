"""End-to-end jobs.  Each takes ``(spark, tables_dir)``, reads the catalog tables it
needs from ``tables_dir`` with declared schemas and returns its result as a DataFrame;
jobs that store results write them under the session's shared work folder first."""
