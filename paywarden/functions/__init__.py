"""Column logic shared by the plans, written as Spark SQL expressions.

A SQL string is sent to the JVM in a single Py4J call, whereas a `Column` tree needs several calls per
node. For plans with hundreds of nodes, this cuts build time from seconds to milliseconds.
"""
