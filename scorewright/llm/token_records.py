"""Token ids in length-delimited binary record files, with an offset index.

A record file is a sequence of frames:

====================  =====================================================
8 bytes               length of the payload, little-endian
4 bytes               masked checksum of these 8 bytes
payload               1 byte: 1 if there is a document id; 8 bytes: the id;
                      then the token ids, 2 or 4 bytes each
4 bytes               masked checksum of the payload
====================  =====================================================

The checksum is CRC-32, rotated and shifted by a constant so that a stored
checksum is not mistaken for data. Files hold documents in ascending ``doc_id``
order (nulls first) and follow each other in that order. The index has the
file, offset and size of every record, for reads in any order; only files it
names are part of the data set, so what a lost or repeated task left behind is
never read.

Null texts count as empty and hold just the end id. Repeated rows are separate
records.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.token_ids import load_token_ids, tokenizer_file
from scorewright.sources.tables import read_table
from scorewright.workspace import run_dir, write_and_read

END_ID = 0
_LENGTH, _CHECK, _KEY = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?q")
_MASK = 0xA282EAD8

INDEX_SCHEMA = "part int, file string, doc_id long, offset long, size long, n_tokens long"
RECORD_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


class CorruptRecord(ValueError):
    """A frame whose length or payload does not match its checksum."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = _KEY.pack(doc_id is not None, doc_id or 0) + ids.tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _CHECK.pack(masked_crc(length)), payload, _CHECK.pack(masked_crc(payload)))
    )


def read_frame(file, dtype: str) -> tuple[int | None, np.ndarray] | None:
    """The next document id and its token ids; None at the end of the file."""
    length = file.read(_LENGTH.size)
    if not length:
        return None
    if len(length) < _LENGTH.size or file.read(_CHECK.size) != _CHECK.pack(masked_crc(length)):
        raise CorruptRecord("damaged record length")
    payload = file.read(_LENGTH.unpack(length)[0])
    if file.read(_CHECK.size) != _CHECK.pack(masked_crc(payload)):
        raise CorruptRecord("damaged record")
    known, doc_id = _KEY.unpack_from(payload)
    return doc_id if known else None, np.frombuffer(payload, dtype, offset=_KEY.size)


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the file system it belongs to, for readers outside the JVM."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def write_records(documents: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write ``documents`` as record files below ``folder`` and return their index."""
    files = shared_uri(documents.sparkSession, f"{folder}/records")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        encoder = load_token_ids(tokenizer_path)
        file, offset = None, 0
        try:
            for batch in batches:
                if file is None:
                    system, path = fs.FileSystem.from_uri(files)
                    system.create_dir(path)
                    name = f"{task.partitionId():08d}-{task.taskAttemptId()}.tokens"
                    file = system.open_output_stream(f"{path}/{name}")
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    ids = np.append(encoder.encode(text or ""), encoder.dtype.type(END_ID))
                    record = frame(doc_id, ids)
                    file.write(record)
                    rows.append((task.partitionId(), f"{files}/{name}", doc_id, offset, len(record), len(ids)))
                    offset += len(record)
                index = pd.DataFrame(rows, columns=["part", "file", "doc_id", "offset", "size", "n_tokens"])
                yield index.astype({"doc_id": "Int64"})
        finally:
            if file is not None:
                file.close()

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return write_and_read(ordered.select("doc_id", "text").mapInPandas(write, INDEX_SCHEMA), f"{folder}/index")


def read_records(index: DataFrame, dtype: str) -> DataFrame:
    """Read every file of ``index`` back: tokens before each document, their number and checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, uri, start in zip(batch["part"], batch["file"], batch["start"]):
                system, path = fs.FileSystem.from_uri(uri)
                rows = []
                with system.open_input_stream(path, buffer_size=1 << 20) as file:
                    while (record := read_frame(file, dtype)) is not None:
                        doc_id, ids = record
                        rows.append((part, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                        start += len(ids)
                out = pd.DataFrame(rows, columns=["part", "doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    # One row per file, so this order fits one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    n_files = max(1, index.select("file").distinct().count())
    return files.repartition(n_files).mapInPandas(read, RECORD_SCHEMA)


def read_records_at(places: DataFrame, dtype: str) -> DataFrame:
    """Token ids of the records that ``places`` (rows of the index) name, in the order given."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = []
            for uri, offset in zip(batch["file"], batch["offset"]):
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_file(path) as file:
                    file.seek(offset)
                    ids.append(read_frame(file, dtype)[1].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids})

    return places.select("doc_id", "file", "offset").mapInPandas(read, "doc_id long, ids array<int>")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, written to record files and read back from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    index = write_records(read_table(spark, data_dir, "documents"), path, run_dir(spark, "token_records"))
    return read_records(index, load_token_ids(path).dtype.str).drop("part")
