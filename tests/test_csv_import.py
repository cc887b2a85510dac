"""CSV files imported in parallel, with broken records set aside."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from dairycast.plans import ingest
from dairycast.sources.sales_files import MissingColumnsError, read_sales_records

HEADER = "batch_id,LINE NO,Date,item_code,Route Code,customer code,sales_quantity,Stales Quantity,remarks\n"


def _write(folder, name, *lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(header + "".join(line + "\n" for line in lines))
    return folder


def test_broken_records_are_set_aside_with_their_text(spark, scratch):
    # Made-up records: two whole ones, one too short, one too long, one incomplete, one with a cut quote.
    short, long = "7,3,05-01-2024,I1", "7,4,05-01-2024,I1,R1,CU1,9,0,,x"
    folder = _write(f"{scratch}/in", "a.csv", '7,1,05-01-2024,I1,R1,CU1,5,1,"says ""more"", soon"', "7,2,05-01-2024,I1,,CU1,2,,", short, long)
    _write(folder, "b.csv", "8,1,TBD,I1,R1,CU1,5,1,", '8,2,05-01-2024,I1,R1,CU1,5,1,"cut', 'off"')
    out = f"{scratch}/out"
    counts = {r["batch_id"]: tuple(r)[1:] for r in ingest.import_sales_csv(spark, folder, out).collect()}
    assert counts == {7: (4, 2, 2, 6.0), 8: (2, 0, 1, 4.0), None: (1, 1, 0, 0.0)}
    assert {r["broken_record"] for r in ingest.read_broken(spark, out).collect()} == {short, long, 'off"'}
    assert [tuple(r)[:3] for r in ingest.read_rejected(spark, out).collect()] == [(8, 1, "no_date")]
    assert sorted((r.batch_id, r.line_no, r.net_qty) for r in ingest.read_clean(spark, out).collect()) == [(7, 1, 4.0), (7, 2, 2.0), (8, 2, 4.0)]
    again = {r["batch_id"]: tuple(r)[1:] for r in ingest.import_sales_csv(spark, folder, out).collect()}
    assert again == counts and ingest.read_lines(spark, out).count() == 7


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    folder = _write(f"{scratch}/in", "a.csv", *(f"1,{i},05-01-2024,I1,R1,CU1,5,1,{'x' * 50}" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        assert read_sales_records(spark, folder).rdd.getNumPartitions() > 3
        assert read_sales_records(spark, folder, multi_line=True).rdd.getNumPartitions() == 1
        assert ingest.import_sales_csv(spark, folder, f"{scratch}/out").first()[1:] == (20000, 0, 20000, 80000.0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_headers_fail_before_anything_is_written(spark, scratch):
    folder = _write(f"{scratch}/in", "a.csv", "1,2", header="Date,ItemCode\n")
    with pytest.raises(MissingColumnsError, match="Item Code.*Stales Quantity"):
        ingest.import_sales_csv(spark, folder, f"{scratch}/out")
    assert os.listdir(scratch) == ["in"]


def test_files_with_another_header_fail_instead_of_being_misread(spark, scratch):
    folder = _write(f"{scratch}/in", "a.csv", "1,1,05-01-2024,I1,R1,CU1,5,1,")
    _write(folder, "b.csv", "1,1,05-01-2024,I1,R1,CU1,1,5,", header=HEADER.replace("sales_quantity,Stales Quantity", "Stales Quantity,sales_quantity"))
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        ingest.import_sales_csv(spark, folder, f"{scratch}/out")


def test_lines_are_stored_without_a_sort(spark, scratch, monkeypatch):
    writers, write = [], DataFrameWriter.parquet
    name = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (writers.append(spark.conf.get(name)), write(self, path)))
    before = spark.conf.get(name)
    ingest.import_sales_csv(spark, _write(f"{scratch}/in", "a.csv", "1,1,05-01-2024,I1,R1,CU1,5,1,", "1,2"), f"{scratch}/out")
    # One per outcome: clean, rejected, broken.
    assert writers == ["3"] and spark.conf.get(name) == before
