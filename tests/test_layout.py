"""Tests for validating that every input file contains all required columns."""

import re

import pytest

from barvault.sources import layout
from barvault.sources.feeds import RAW_BARS
from barvault.sources.landing import read_feed
from barvault.tables import MissingColumns
from tests.building import make_pull, raw_bar, write_file

PULL = make_pull([raw_bar("2025-01-02"), raw_bar("2025-01-03")])


def test_validation_reads_only_footers_and_timestamps_of_valid_files(spark, tmp_path):
    for _ in range(3):
        write_file(tmp_path, RAW_BARS, PULL)
    raw_df = spark.read.schema(layout.build_sentinel_schema(RAW_BARS)).parquet(
        str(tmp_path)
    )
    invalid_files_df = layout.find_files_missing_columns(raw_df, RAW_BARS)
    assert invalid_files_df.collect() == []

    scans = invalid_files_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = {
        tuple(scan.requiredSchema().fieldNames()): scan.metrics()
        .apply("numOutputRows")
        .value()
        for scan in map(scans.apply, range(scans.size()))
    }
    assert {columns: n for columns, n in rows_read.items() if n} == {("fetched_at",): 6}


@pytest.mark.parametrize(
    "lacking", [["volume"], ["fetched_at"], ["row_id", "turn", "fetched_at"]]
)
def test_error_reports_file_name_and_all_missing_columns(spark, tmp_path, lacking):
    input_dir = tmp_path / "100% of pull #1"
    write_file(input_dir, RAW_BARS, PULL)
    invalid_file = write_file(input_dir, RAW_BARS, PULL, *lacking)
    write_file(input_dir, RAW_BARS, PULL)
    error_pattern = rf"columns: {', '.join(lacking)} \(absent from .*{re.escape(invalid_file.name)}\)"
    with pytest.raises(MissingColumns, match=error_pattern):
        read_feed(spark, RAW_BARS, str(input_dir))
