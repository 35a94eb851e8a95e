"""Predefined jobs that run on a data directory, with one package per domain.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that can be
expressed in plain SQL have a SQL file of the same name in their package (see ``definitions``).
"""
