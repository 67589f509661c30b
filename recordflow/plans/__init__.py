"""Batch jobs for the catalogue, one package per domain.

In each package, `queries.py` binds the domain's transformations to the input tables: every query
takes a SparkSession and the input directory and returns a DataFrame.
"""
