"""Builders for row-level and aggregate Spark SQL expression strings.

Each function takes expressions (usually column names) and returns an expression for use with
``selectExpr``, ``where`` or ``F.expr``. A SQL string needs only one JVM call regardless of nesting
depth, which keeps plan construction fast on 90-column tables.
"""
