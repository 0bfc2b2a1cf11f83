"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables of a folder. Intermediate tables are written
below the session's ``spark.checkpoint.dir`` (see ``storage``).
"""
