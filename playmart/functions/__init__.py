"""Scalar SQL expression builders.

Each function takes Spark SQL expressions (usually column names) and returns one, for use in
``selectExpr``, ``where`` or custom SQL. All expressions run inside the JVM, and none depends
on the session's time zone or ANSI mode.
"""
