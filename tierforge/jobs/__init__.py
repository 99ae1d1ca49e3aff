"""Prebuilt jobs for an order-to-cash dataset: orders, items, materials, postings and partners.

Each job takes ``(spark, data_dir)``, reads the source tables from ``data_dir``, runs in an isolated warehouse
and returns its result. Each module has a companion ending in ``_sql`` with equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
