"""Analyses and batch jobs, with one package per subject area.

Every package has the same structure. Analysis modules contain DataFrame transformations. ``jobs`` contains the entry
points that take paths and write results. ``queries`` runs each analysis and job on a data directory as
``query(spark, data_dir)``, and ``sql`` provides the equivalent DuckDB SQL that the tests use as a reference.
"""
