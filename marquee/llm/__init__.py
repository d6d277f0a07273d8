"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator over a table of documents; ``queries`` holds one
``(spark, folder)`` function per named job.
"""
