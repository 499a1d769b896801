"""A lakehouse for a group of animal hospitals, built on vanilla Spark and Parquet.

``sources`` ingests the hospitals' files, ``functions`` and ``operators`` are the domain-agnostic
building blocks, ``plans`` contains the hospital data model and its batch jobs, ``streaming`` the incremental
jobs, and ``storage`` the table storage layer. ``workflow`` runs the end-to-end pipeline, ``catalog`` lists the
built-in queries, and ``cli`` exposes both on the command line.
"""

__version__ = "0.2.0"
