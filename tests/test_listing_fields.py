"""Listing fields in made-up lines that are easy to split wrongly."""

from bourse.functions.parsing import csv_fields


def test_empty_first_field_inner_quote_and_long_name(spark):
    long_name = '"' + "x, " * 17_000 + '"'
    lines = [(",NYSE,Nm,Tech,Chips", ["", "NYSE", "Nm", "Tech", "Chips"]),
             ('AA,NYSE,6" PIPE CO,Tech,Chips', ["AA", "NYSE", '6" PIPE CO', "Tech", "Chips"]),
             (f"AA,NYSE,{long_name},Tech,", ["AA", "NYSE", long_name, "Tech", ""])]
    rows = spark.createDataFrame(lines, "line string, wanted array<string>")
    assert all(r.found == r.wanted for r in rows.select("wanted", csv_fields("line").alias("found")).collect())
