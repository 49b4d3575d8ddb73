"""Reusable scalar transformations, defined as Spark SQL expressions.

The helpers take and return SQL strings, so they compose in ``selectExpr`` and ``where``. Each
expression reaches the JVM in one call, whereas building it from ``Column`` objects takes hundreds.
None of them depends on the session's time zone or ANSI mode.
"""
