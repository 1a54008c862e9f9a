"""Column expressions: text, numbers, dates, price text and interval labels.

All are built from Spark's native functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""
