"""Scalar business rules, written as Spark SQL expression strings.

SQL strings are easy to compose, work in ``selectExpr``, ``where`` and ``spark.sql``, and need only
one JVM call regardless of expression size. Arguments are also SQL, usually column names.
"""
