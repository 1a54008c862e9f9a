"""Structured Streaming jobs that keep aggregates current as files arrive.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
state in a checkpoint under a shared folder, and writes every micro-batch's
updated rows to its own ``epoch=<n>`` folder of an output table. Writing an
epoch replaces that folder, so a batch replayed after a failure overwrites
itself instead of adding a second copy; readers take the newest row per key.
"""
