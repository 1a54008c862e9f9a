"""ZIP-archived CSV reader on archives built by the test."""

from __future__ import annotations

import os
import random
import zipfile

from pyspark.sql import types as T

from tablewise.sources.archives import read_zipped_csv

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("market", T.StringType()),
                       T.StructField("funding_rounds", T.DoubleType())])


def test_reads_members_of_every_archive(spark, scratch):
    # made-up export rows for the test: padded headers, quotes, NA tokens, junk numbers
    first = ('name; market ;funding_rounds\n"Acme; Ltd"; Software ;2\n'
             '"Say ""hi""";;1.5\n')
    second = "Name;Market;Funding Rounds\nZed;NA;n/a\nYon; Games ;x\n"
    os.makedirs(f"{scratch}/in/sub")
    with zipfile.ZipFile(f"{scratch}/in/a.zip", "w") as z:
        z.writestr("export.csv", first)
    with zipfile.ZipFile(f"{scratch}/in/sub/b.zip", "w") as z:
        z.writestr("part1.csv", second)
        z.writestr("part2.csv", "name;market;funding_rounds\nQ;Q;3\n")
    with open(f"{scratch}/in/readme.txt", "w") as fh:
        fh.write("not an archive")
    rows = sorted(read_zipped_csv(spark, f"{scratch}/in", SCHEMA).collect(), key=lambda r: r[0])
    assert [tuple(r) for r in rows] == [
        ("Acme; Ltd", " Software ", 2.0), ("Q", "Q", 3.0), ('Say "hi"', None, 1.5),
        ("Yon", " Games ", None), ("Zed", None, None)]


def test_archives_are_read_in_pieces(spark, scratch):
    # made-up rows for the test; stored and packed members, so that bytes of all kinds and long lines occur
    rng = random.Random(4)
    want = []
    for k in range(3):
        with zipfile.ZipFile(f"{scratch}/{k}.zip", "w", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED][k % 2]) as z:
            rows = [(f"é {k} {i} {rng.random()}", "two\nlines", float(i)) for i in range(3000)]
            z.writestr("export.csv", "name;market;funding_rounds\n" + "".join(f'{a};"{b}";{c}\n' for a, b, c in rows))
            z.comment = b"ends with a newline\n" if k == 2 else b""
        want += rows
    # The second setting stands in for the 2 GiB that one value can hold.
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.sources.binaryFile.maxLength": "1000"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert sorted(map(tuple, read_zipped_csv(spark, f"file://{scratch}", SCHEMA).collect())) == sorted(want)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
