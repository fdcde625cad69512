"""End-to-end jobs.  Each takes ``(spark, tables_dir)``, reads the service's tables from
``tables_dir`` and returns its result as a DataFrame; jobs that store results write them
under the session's shared checkpoint folder."""
