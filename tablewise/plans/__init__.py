"""Named analyses, one module per subject.

Each public analysis takes the session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame. Where an
analysis can be stated in SQL, the module holds that SQL as a constant named
after what it computes; the tests run it with DuckDB and compare.
"""
