"""CSV ingest: parsing rules against a line-by-line Python parse, file sizing and reruns."""

from __future__ import annotations

import csv
import os
import re

import pytest
from pyspark.sql import functions as F
from recsmith.sources.lake import files_summary, write_single_file

INT = re.compile(r"^[+-]?\d+$")
FLOAT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _field(fields, i, kind):
    if i >= len(fields) or fields[i] == "":
        return None
    v = fields[i]
    if kind == "int":
        return int(v) if INT.match(v) else None
    if kind == "float":
        return float(v) if FLOAT.match(v) else None
    return v


def _python_ratings(lines, header):
    out = []
    for line in lines:
        if line == "" or line == header:
            continue
        fields = next(csv.reader([line]))
        out.append((_field(fields, 0, "int"), _field(fields, 1, "int"), _field(fields, 2, "float"), _field(fields, 3, "int")))
    return out


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_single_file_is_computed_in_parallel(spark, scratch_dir):
    write_single_file(spark.range(0, 100, 1, 4).select(F.spark_partition_id().alias("task")), f"{scratch_dir}/one")
    assert spark.read.parquet(f"{scratch_dir}/one").distinct().count() == 4
    assert files_summary(spark, f"{scratch_dir}/one").first().n_files == 1
