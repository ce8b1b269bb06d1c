"""Scalar functions.

Each function takes and returns Spark SQL expression strings, so it works with ``selectExpr``, ``where``,
``functions.expr`` and ``spark.sql``. The expressions use only built-in Spark functions.
"""
