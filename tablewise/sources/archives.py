"""Delimited text files inside ZIP archives.

Spark has no ZIP codec, and a file does not fit one value beyond 2 GiB. So
the text source reads archives as bytes between newlines, from any store that
Spark reads; one task for each archive puts them together in a temporary file
and streams its members out as records, which are stored. Spark then parses
the stored records in parallel, however many came from one archive. Memory does
not grow with an archive; a task's disk does, as a ZIP stream cannot be split.
"""

from __future__ import annotations

import csv
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.numbers import coerce_double
from tablewise.functions.text import normalize_column_names
from tablewise.operators.joins import materialize
from tablewise.sources.csv import NA_TOKENS


def _records(lines: Iterable[bytes]) -> Iterator[str]:
    """Lines joined to records: a line break between quotes belongs to the value. Empty lines are left out."""
    held, quoted = [], False
    for line in lines:
        held.append(line)
        quoted ^= line.count(b'"') % 2 == 1
        if not quoted:
            record = b"".join(held).decode().rstrip("\r\n")
            held = []
            if record:
                yield record
    if held:
        yield b"".join(held).decode()


def _unpack(chunk_rows: int):
    """Every record of every member beside the member's header."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, size), own in groupby(lines, key=lambda line: line[:2]):
            with tempfile.TemporaryFile() as file:
                file.writelines(part for line in own for part in (line[2], b"\n"))
                file.truncate(size)  # the last line may have no newline
                with zipfile.ZipFile(file) as archive:
                    for member in archive.infolist():
                        if member.is_dir():
                            continue
                        with archive.open(member) as text:
                            records = _records(text)
                            header = next(records, "").removeprefix("\ufeff")
                            while chunk := list(islice(records, chunk_rows)):
                                yield pa.RecordBatch.from_arrays([pa.array([header] * len(chunk)), pa.array(chunk)], ["header", "record"])
    return run


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Bytes of the archives under ``path``, cut at newlines; each archive in order within one partition."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip")
             .option("lineSep", "\n").text(path))
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                         F.col("value").cast("binary").alias("line"),
                         F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    return lines.repartition("path").sortWithinPartitions("path", "block", "at").select("path", "size", "line")


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                    na_tokens: list[str] = NA_TOKENS, chunk_rows: int = 50_000) -> DataFrame:
    """Rows of every delimited member of the ZIP archives under ``path``.

    Headers are matched to ``schema`` after normalising (strip, lower case,
    underscores), so padded export headers line up. NA tokens become NULL;
    numeric fields that are not plain numbers become NULL.
    """
    names = [f.name for f in schema.fields]
    stored = materialize(_lines(spark, path).mapInArrow(_unpack(chunk_rows), "header string, record string"))
    parts = [spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in names]))]
    for row in stored.select("header").distinct().collect():  # one for each layout of the export
        found = normalize_column_names(next(csv.reader([row.header], delimiter=sep)))
        layout = ", ".join(f"`{c}` string" for c in found)
        fields = stored.where(F.col("header") == row.header).select(
            F.from_csv("record", layout, {"sep": sep, "escape": '"'}).alias("r"))
        parts.append(fields.select(*[(F.col(f"r.`{n}`") if n in found else F.lit(None).cast("string")).alias(n) for n in names]))
    text = reduce(DataFrame.unionByName, parts)
    cleaned = text.select(*[F.when(~F.col(n).isin(na_tokens), F.col(n)).alias(n) for n in names])
    return cleaned.select(*[
        F.col(f.name) if isinstance(f.dataType, T.StringType)
        else coerce_double(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
