"""Records of CSV files whose quoted fields may hold line breaks, found by many tasks at once.

A line break ends a record unless it stands inside quotes, that is, after an
odd number of quote characters. So every split of a file is read as plain
lines, each with the parity of the quotes before it in its split. The parities
of whole splits, added up in file order, then tell for each line whether it
begins a record. Only lines of records with inner line breaks are shuffled.

Fields with quotes, commas or line breaks must be quoted and inner quotes
doubled; records end with ``\\n`` or ``\\r\\n``, and empty lines are no records.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.workspace import run_dir, write_and_read

BLOCK = ["file", "block"]
LINE_SCHEMA = "file string, block long, line long, text string, odd boolean, inside int, begun0 long, begun1 long"


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line what its split knows of it.

    ``odd`` tells whether it holds an odd number of quotes, ``inside`` is the
    parity of those before it, and ``begun0`` and ``begun1`` number the records
    begun so far if the split itself begins outside or inside quotes.
    """
    place, line, parity, begun = None, 0, 0, [0, 0]
    for batch in batches:
        files, blocks = batch.column("file").dictionary_encode(), batch.column("block").to_numpy()
        codes = files.indices.to_numpy()
        changes = np.flatnonzero((codes[1:] != codes[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for start, end in zip([0, *changes], [*changes, len(blocks)]):
            if start == end:
                continue
            here = (files.dictionary[codes[start]].as_py(), blocks[start])
            if here != place:
                place, line, parity, begun = here, 0, 0, [0, 0]
            part = batch.slice(start, end - start)
            text = part.column("text")
            odd = pc.count_substring(text, '"').to_numpy() % 2
            after = (parity + np.cumsum(odd)) % 2
            inside = after ^ odd
            blank = pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
            numbers = [begun[p] + np.cumsum(~blank & (inside == p)) for p in (0, 1)]
            columns = [
                *(part.column(c) for c in BLOCK),
                pa.array(line + np.arange(len(odd))),
                text,
                pa.array(odd == 1),
                pa.array(inside.astype(np.int32)),
                *map(pa.array, numbers),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["file", "block", "line", "text", "odd", "inside", "begun0", "begun1"]
            )
            line, parity, begun = line + len(odd), int(after[-1]), [int(n[-1]) for n in numbers]


def _split_starts(lines: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and the file's records begun before it."""
    splits = lines.groupBy(*BLOCK).agg(
        F.count_if("odd").alias("quotes"), F.max("begun0").alias("begun0"), F.max("begun1").alias("begun1")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quoted = (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).cast("int")
    splits = splits.withColumn("quoted", quoted)
    splits = splits.withColumn("records", F.when(F.col("quoted") == 0, F.col("begun0")).otherwise(F.col("begun1")))
    before = F.coalesce(F.sum("records").over(earlier), F.lit(0))
    return splits.select(*BLOCK, "quotes", "quoted", "records", before.alias("before"))


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names of the headed CSV files under ``path``, and their records.

    Records are rows of ``text`` with their position ``place`` among all
    records, files taken in the order of their names. Files whose headers
    differ, or that end inside quotes, are an error.
    """
    out = run_dir(spark, "csv_records")
    located = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )
    lines = write_and_read(located.mapInArrow(_count_lines, LINE_SCHEMA), f"{out}/lines")
    splits = write_and_read(_split_starts(lines), f"{out}/splits")

    files = splits.groupBy("file").agg(F.sum("quotes").alias("quotes"), F.sum("records").alias("records"))
    unclosed = files.where("quotes % 2 = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed.file} ends inside a quoted field")
    by_name = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    firsts = files.select("file", F.coalesce(F.sum(F.col("records") - 1).over(by_name), F.lit(0)).alias("first"))

    # One row for each split, that is, for every 128 MB of text by Spark's defaults.
    known = lines.join(F.broadcast(splits.join(firsts, "file").select(*BLOCK, "quoted", "before", "first")), BLOCK)
    begun = F.when(F.col("quoted") == 0, F.col("begun0")).otherwise(F.col("begun1"))
    known = known.withColumn("record", F.col("before") + begun - 1)
    begins = F.col("inside") == F.col("quoted")
    single = known.where(begins & ~F.col("odd") & ~F.col("text").isin("", "\r")).select("file", "first", "record", "text")
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("block", "line", "text"))), lambda p: p["text"])
    several = known.where(~begins | F.col("odd")).groupBy("file", "first", "record")
    records = single.unionByName(several.agg(F.concat_ws("\n", pieces).alias("text")))
    records = records.withColumn("text", F.regexp_replace("text", "\r\\z", ""))

    headers = records.where("record = 0").select("text").distinct().limit(2).collect()
    names = {tuple(next(csv.reader([r.text]))) for r in headers}
    if len(names) > 1:
        raise ValueError(f"the files at {path} differ in their headers")
    place = (F.col("first") + F.col("record") - 1).alias("place")
    return [*names.pop()] if names else [], records.where("record > 0").select(place, "text")
