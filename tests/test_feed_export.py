"""Reading exported CSV feeds. All records are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from scorewright.sources.csv_feed import load_feed_export, read_feed_export
from scorewright.sources.csv_records import read_records


def write_files(folder: str, files: dict[str, str]) -> str:
    path = os.path.join(folder, "export")
    os.mkdir(path)
    for name, text in files.items():
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return path


def test_records_keep_their_order_and_text(spark, scratch_dir):
    header = "Amount,TransactionStartTime,CustomerId,ProductCategory,ChannelId\n"
    path = write_files(
        scratch_dir,
        {
            "part-1.csv": header + "7,2025-01-01T00:00:00Z,CU4,last,2\n",
            "part-0.csv": header
            + '-2.5,2025-01-01T00:00:00Z,CU1,"one, ""two""\r\n three ",1\n'
            + '"N/A",2025-01-01T00:00:00Z,CU2,x,1\n'
            + '1e3,2025-01-01T00:00:00Z," CU3","nan",""\n' * 2,
        },
    )
    rows = load_feed_export(spark, path).orderBy("row_seq").collect()
    assert [(r.row_seq, r.customer_id, r.amount, r.value, r.product_category, r.channel_id) for r in rows] == [
        (0, "CU1", -2.5, 2.5, 'one, "two"\r\n three ', 1),
        (2, " CU3", 1000.0, 1000.0, None, None),
        (3, " CU3", 1000.0, 1000.0, None, None),
        (4, "CU4", 7.0, 7.0, "last", 2),
    ]
    assert all(r.batch_id is None for r in rows)


def test_unusable_exports_fail(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_feed_export(spark, os.path.join(scratch_dir, "absent"))
    path = write_files(scratch_dir, {"a.csv": "CustomerId,Amount\nCU1,1\n"})
    with pytest.raises(ValueError, match="TransactionStartTime"):
        read_feed_export(spark, path)


def test_text_in_a_number_column_fails(spark, scratch_dir):
    path = write_files(scratch_dir, {"a.csv": "CustomerId,Amount,TransactionStartTime\nCU1,many,2025-01-01T00:00:00Z\n"})
    with pytest.raises(Exception, match="Amount holds no number"):
        read_feed_export(spark, path)


def test_large_files_are_read_in_splits(spark, scratch_dir):
    rng = random.Random(5)
    signs = ["a", "é", ",", '"', "\n", "\r\n", " ", "\n\n", '"\n"']
    header = ["CustomerId", "ProductCategory", "Amount", "TransactionStartTime"]
    names = {}
    for ending in ("\n", "\r\n"):
        values = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000)]
        values[1500] = "\n" * 9000  # longer than a split
        name = f"part-{len(names)}.csv"
        names[name] = values
    folder = write_files(scratch_dir, {})
    for (name, values), ending in zip(names.items(), ("\n", "\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator=ending)
            out.writerow(header)
            out.writerows(("CU1", value, i, "2025-01-01T00:00:00Z") for i, value in enumerate(values))
            f.write(ending)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = read_feed_export(spark, folder).orderBy("row_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.row_seq for r in rows] == list(range(6000))
    assert [r.amount for r in rows] == [*range(3000)] * 2
    assert [r.product_category or "" for r in rows] == [v for values in names.values() for v in values]


def test_broken_files_fail(spark, scratch_dir):
    path = write_files(scratch_dir, {"a.csv": 'x,y\n1,"2\n'})
    with pytest.raises(ValueError, match="inside a quoted field"):
        read_records(spark, path)
    with open(os.path.join(path, "a.csv"), "w") as f:
        f.write("x,y\n1,2\n")
    with open(os.path.join(path, "b.csv"), "w") as f:
        f.write("y,x\n1,2\n")
    with pytest.raises(ValueError, match="differ in their headers"):
        read_records(spark, path)
