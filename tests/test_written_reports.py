"""Reports that jobs write beside their result, read back from the files."""

import csv
import glob
import os

from cairn.plans import income


def read_back(folder):
    rows = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            rows.append(list(csv.DictReader(file, escapechar="\\")))
    return rows


def test_profile_is_one_file_with_padded_columns(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    profile = income.distinct_profile(spark, tables, str(tmp_path / "profile")).collect()
    [written] = read_back(tmp_path / "profile")
    assert list(written[0]) == income.PROFILED
    for column in income.PROFILED:
        values = [r["value"] or "" for r in sorted(profile, key=lambda r: r["position"]) if r["column_name"] == column]
        assert [row[column] for row in written] == values + [""] * (len(written) - len(values))
