"""Jobs that turn raw documents and conversations into training data for language models.

Each module holds one operator over DataFrames and the job ``name(spark, tables_dir)``
that applies it to the landed tables.
"""
