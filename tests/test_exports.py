import pytest

from quotemill.plans.features import build_features_from_folder
from quotemill.queries.exports import restore_download_folder
from quotemill.schema import FIELDS
from quotemill.sources.archive import write_archived_files
from quotemill.sources.exports import scan_files, scan_folder
from tests.support import assert_same_table, collect_columns, write_files


def test_hidden_files_and_folders_are_read_exactly_once(spark, tmp_path):
    paths = [
        "_a/a.csv",
        ".a/a.csv",
        "a/_a.CSV",
        "a/.csv",
        "_a=b/_a=b.csv",
        "_metadata/a.csv",
        "a/_metadata.csv",
    ]
    root = str(
        write_files(
            tmp_path / ".root",
            dict.fromkeys([*paths, "_a/_deep/a.csv"], "Date\n1/2/2024"),
        )
    )
    lines = scan_folder(spark, root).lines.filter("line_no = 1").collect()
    assert sorted(f"{row.series}/{row.file_name}" for row in lines) == sorted(paths)
    scanned_rows = scan_files(
        spark, [f"{root}/{path}" for path in paths], relative_to=root
    ).collect()
    assert sorted(row.file_path for row in scanned_rows) == sorted(paths)


def test_features_for_extra_numeric_columns_are_opt_in(spark, tmp_path):
    root = str(
        write_files(
            tmp_path,
            {
                "Tin/a.csv": "Date,Price,Open Int.,Note\n1/1/2024,7,10,1\n1/3/2024,8,40,x"
            },
        )
    )
    assert len(build_features_from_folder(spark, root).table.columns) == 107
    features_df = build_features_from_folder(spark, root, keep_extra_columns=True).table
    result = collect_columns(features_df, ["field_name", "quote_date"])
    assert set(result["field_name"]) == {"Open Int.", *FIELDS}
    assert (result["ma_20d"][:3], result["was_null"][:3]) == ([10, 10, 20], [0, 1, 0])


def test_large_hidden_file_is_split_across_partitions(spark, tmp_path):
    root = write_files(tmp_path, {"_Tin/.a.csv": "Date\n" + "1/2/2024\n" * 500})
    lines = (
        scan_folder(spark, str(root), piece_bytes=100)
        .lines.selectExpr("line_no", "spark_partition_id()")
        .collect()
    )
    assert (
        sorted(row[0] for row in lines) == list(range(501))
        and len({row[1] for row in lines}) > 1
    )


@pytest.mark.parametrize("piece_bytes", [3, 300])
def test_split_scan_matches_whole_file_scan(spark, odd_tables, piece_bytes):
    root = restore_download_folder(spark, odd_tables.folder)
    whole_file_scan = scan_folder(spark, root)
    split_scan = scan_folder(spark, root, piece_bytes)
    assert_same_table(split_scan.lines.toArrow(), whole_file_scan.lines.toArrow())
    assert_same_table(split_scan.rejected.toArrow(), whole_file_scan.rejected.toArrow())


def test_archive_restore_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    files = [("a b/c.csv", "﻿é\r\n"), ("d.csv.gz", "plain"), ("e", "")]
    assert (
        write_archived_files(
            spark.createDataFrame(files, ["file_path", "file_text"]),
            str(tmp_path / "root"),
        )
        == 3
    )
    assert [
        (path, (tmp_path / "root" / path).read_bytes().decode()) for path, _ in files
    ] == files
    with pytest.raises(ValueError, match="not empty"):
        write_archived_files(
            spark.createDataFrame(files, ["file_path", "file_text"]),
            str(tmp_path / "root"),
        )
    with pytest.raises(Exception, match="outside the root"):
        write_archived_files(
            spark.createDataFrame([("../x", "")], ["file_path", "file_text"]),
            str(tmp_path / "other"),
        )
