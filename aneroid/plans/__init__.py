"""Named queries over a data directory.

Each query takes ``(spark, data_dir)``, runs a job or report on the directory's tables and returns
the result. Jobs write to a new directory under ``spark.checkpoint.dir``, never to the data directory.
Queries expressible in SQL have a reference query in ``sql/<name>.sql`` that the tests compare against.
"""
