"""Domain jobs: each composes operators into one lazy Spark plan.

Jobs named after a query take ``(spark, tables_dir)`` and return a
DataFrame; helpers ending in ``_frame`` take DataFrames and compose.
"""
