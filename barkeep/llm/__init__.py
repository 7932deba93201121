"""Operators for preparing training text: deduplication, decontamination, scoring, mixing, packing.

Every operator takes DataFrames and parameters and returns a DataFrame; the
functions named after a question (``removed_bytes``, ``contamination`` ...)
take ``(spark, folder)`` and read the folder's tables.
"""
