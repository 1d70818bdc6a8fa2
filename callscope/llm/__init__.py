"""Operations on text corpora for language-model training data, as Spark jobs.

Each module holds one operation with its own general interface, and a job of
``(spark, data_dir)`` that applies it to a whole landed table (``documents`` or ``pages``).
"""
