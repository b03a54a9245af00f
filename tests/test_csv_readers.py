import os

import pytest

from tillflow.sources import csv_files

HEADER = "OrderID,ProductID,ProductName,Amount,Price,Discount"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_headed_read_handles_bom_crlf_and_short_lines(spark, scratch):
    # made-up till files: a byte-order mark with CRLF endings, and a short line
    _write(scratch, "Shop-1-20210105-06.csv", "﻿" + HEADER + "\r\n120210105060000,1,Tea,2,20000,0\r\n\r\n")
    _write(scratch, "Shop-2-20210105-06.csv", HEADER + "\n220210105060000,2,Latte,1\n220210105060001,2,Latte,x,5, 7 \n")
    _write(scratch, "notes.txt", "not a sales file\n")
    rows = sorted(tuple(r) for r in csv_files.read_sales_headed(spark, scratch).collect())
    assert rows == [
        (120210105060000, 1, "Tea", 2, 20000, 0, "Shop-1-20210105-06.csv"),
        (220210105060000, 2, "Latte", 1, None, None, "Shop-2-20210105-06.csv"),
        (220210105060001, 2, "Latte", None, 5, 7, "Shop-2-20210105-06.csv"),
    ]


@pytest.mark.parametrize(
    "first_line", ["OrderID,ProductID,Name,Amount,Price,Discount", "120210105060001,1,Tea,1,20000,0"]
)
def test_headed_read_refuses_a_different_header(spark, scratch, first_line):
    _write(scratch, "Shop-1-20210105-06.csv", HEADER + "\n120210105060000,1,Tea,2,20000,0\n")
    _write(scratch, "Shop-1-20210105-07.csv", first_line + "\n120210105070000,1,Tea,2,20000,0\n")
    with pytest.raises(Exception):
        csv_files.read_sales_headed(spark, scratch).collect()


def test_positional_read_keeps_headerless_files_and_drops_every_header(spark, scratch):
    _write(scratch, "a.csv", "120210105060000,1,Tea,2,20000,0\n120210105060001,1,Tea,2,20000,0\n")
    _write(scratch, "b.csv", HEADER + "\n220210105060000,2,Latte,1,50000,0\n" + HEADER + "\n")
    _write(scratch, "c.csv", HEADER + "\n")
    got = csv_files.read_sales_lines(spark, scratch).groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in got} == {"a.csv": 2, "b.csv": 1}


def test_inferred_types_follow_the_values(spark, scratch):
    _write(scratch, "a.csv", HEADER + "\n120210105060000,1,Tea,two,20000,0\n120210105060001,1,Tea,1,20000.5,\n")
    got = {r.column_name: r.inferred_type for r in csv_files.infer_column_types(
        csv_files.read_sales_text_columns(spark, scratch)).collect()}
    assert got == {"OrderID": "bigint", "ProductID": "int", "ProductName": "string", "Amount": "string",
                   "Price": "double", "Discount": "int"}
