"""Tests that inputs are parsed consistently regardless of content or session configuration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkiln.frames import stage
from modelkiln.functions.json import parse_strict
from modelkiln.operators import datasets
from modelkiln.sources.datasets import parse_files
from modelkiln.sources.documents import qualify_location
from modelkiln.sources.files import file_system, read_files
from modelkiln.sources.tables import read_table
from tests.plain_readers import npy
from tests.support import assert_rows_equal, assert_tables_equal


@pytest.mark.parametrize(
    ("whole", "data_type"),
    [("[[1,2]]", "array<array<int>>"), ('{"a":1}', "map<string, variant>")],
)
def test_strict_json_parsing_rejects_trailing_content(spark, whole, data_type):
    # These suffixes intentionally make the JSON malformed.
    suffixes = [
        '],"x":[1',
        '],"x":[',
        ',"x":1',
        '],"complete":true}',
        ',"complete":true}',
        ",null",
    ]
    input_df = spark.createDataFrame(
        [(whole + suffix,) for suffix in [*suffixes, " \n"]], "text string"
    )
    valid_df = input_df.filter(parse_strict(F.col("text"), data_type).isNotNull())
    assert_rows_equal(valid_df, [(whole + " \n",)])


def test_csv_timestamps_without_timezone_are_parsed_as_utc(spark, tmp_path):
    timestamps = [
        "1970-01-02",
        "1970-01-02 00:00:00",
        "1970-01-02T09:00:00.0+09:00",
        "soon",
    ]
    header = "sale_id,purchase_date,customer_id,product_id,amount,discount,age,gender,location"
    lines = [
        f"{header},category,is_returned",
        *(f"{i},{ts}" for i, ts in enumerate(timestamps)),
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    sales_df = read_table(spark, str(tmp_path / "sales.csv"), "sales_data")
    epoch_seconds_df = sales_df.select("sale_id", F.unix_seconds("purchase_date"))
    assert_rows_equal(
        epoch_seconds_df, [(0, 86_400), (1, 86_400), (2, 86_400), (3, None)]
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    path = str(tmp_path / "a é%41")
    assert file_system(qualify_location(spark, path))[1] == path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.store.link./in", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://store")
    try:
        assert qualify_location(spark, "/in/files") == "viewfs://store/in/files"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_splitting_large_files_across_tasks_preserves_rows_and_rejections(
    spark, tmp_path
):
    lines = b"".join(
        b"%d,%d,NA\r\n" % (n, n % 3) + b"\n" * (n % 7 == 0) for n in range(300)
    )
    matrix = np.asfortranarray(np.arange(600.0).reshape(200, 3))
    contents = {
        "a +é.csv": b'\xef\xbb\xbf\n"x\n""y",target,z\n' + lines + b"1,2,3",
        "late_word.csv": b"x,target,z\n" + lines + b"1,2,word\n" + lines,
        "small.csv": b"x,target\n1,2\n",
        "b.npy": npy(matrix),
        "b_targets.npy": npy(np.arange(200, dtype=np.uint8)),
        "cut.npy": npy(matrix)[:-1],
    }
    (tmp_path / "datasets").mkdir()
    for name, content in contents.items():
        (tmp_path / "datasets" / name).write_bytes(content)
    files_df = read_files(spark, str(tmp_path), "datasets")
    whole_file_df = stage(parse_files(files_df.select("path", "content")))
    chunked_df = parse_files(files_df, piece_bytes=400)
    assert len(chunked_df.inputFiles()) > 2
    chunked_df = stage(chunked_df)
    assert chunked_df.count() > 30 and datasets.rejections(whole_file_df).count() == 2
    for transform in (datasets.dataset_rows, datasets.rejections, datasets.catalog):
        assert_tables_equal(transform(chunked_df), transform(whole_file_df))
