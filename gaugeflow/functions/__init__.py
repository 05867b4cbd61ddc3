"""Column expressions shared by batch, streaming and query code.

All of them are built from ``pyspark.sql.functions`` so they run inside the JVM
and inside whole-stage generated code; none is a Python UDF.
"""
