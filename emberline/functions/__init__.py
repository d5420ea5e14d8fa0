"""Builders for native Spark SQL expressions.

Each function takes SQL expressions (such as column names) and returns one for use in
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. Using strings lets formulas be stored in
config files and builds a wide projection in a single JVM call instead of one per operator.
"""
