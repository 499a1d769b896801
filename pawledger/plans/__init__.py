"""The hospital data model and its batch jobs, with one package per layer or subject area.

Each package has a ``queries`` module of predefined ``(spark, data_dir)`` functions, and a ``sql`` folder
of equivalent plain SQL queries that the tests use as a reference.
"""
