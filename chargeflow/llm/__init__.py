"""Jobs that turn raw web text into training data for language models.

Each module holds one operator with a general interface, and one function of
``(spark, data_dir)`` that applies it to its whole table and returns a digest
of the result.  Tables lie in ``data_dir`` as ``<name>.parquet``.
"""
