"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet table per landing feed (``<name>.parquet``)
plus the recommender's parameter tables. Jobs return DataFrames; the ones whose
purpose is a write (ingest, upserts, streams) perform it into a fresh folder
under the session's checkpoint directory and return the table read back.
"""
