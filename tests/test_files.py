"""Tests for reading raw and compacted files by path prefix."""

import gzip

import pytest

from playledger import Source
from playledger.plans import packing
from tests.support import to_multiset, settings, write_files

TEXTS = {
    "songs/A/A/1.json": '{\n  "title": "caf\u00e9"\r\n}\n',
    "songs/A/deep/er/2 + [x] 100%.json": "{}",
    "songs/AB/3.json": "not json",
    "songs/a/4.json": "{}",
    "songs/B/5.json": " ",
    "songs-old/6.json": "{}",
}


@pytest.mark.parametrize(
    "prefix", ["songs/A", "songs/A/", "songs", "songs/", "songs/A/deep/er/2 + [x]"]
)
def test_prefix_is_matched_literally_for_raw_and_compacted_files(
    spark, warehouse, tmp_path, prefix
):
    write_files(tmp_path / "drop {1}", TEXTS)
    expected = to_multiset(
        [(path, text) for path, text in TEXTS.items() if path.startswith(prefix)]
    )
    assert (
        to_multiset(Source(str(tmp_path / "drop {1}"), prefix).files(spark)) == expected
    )

    archive = packing.pack_song_files(warehouse, str(tmp_path / "drop {1}" / "songs"))
    assert (
        to_multiset(Source(archive.location, prefix, packed=True).files(spark))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "pattern"),
    [
        ("s3a://drop/logs", "s3a://drop/logs*"),
        ("s3a://drop", "s3a://drop/*"),
        ("/a/b/", "/a/b/*"),
        ("b", "./b*"),
    ],
)
def test_path_prefix_is_split_into_folder_and_prefix(text, pattern):
    assert Source.of(text).pattern == pattern


def test_lines_are_numbered_across_splits_without_a_shuffle(spark, tmp_path):
    long_file_lines = [f"line {i}" if i % 7 else "" for i in range(1, 3001)]
    write_files(
        tmp_path,
        {
            "logs/long.json": "\n".join(long_file_lines) + "\n",
            "logs/sub/short.json": "one\rstill one\ntwo",
        },
    )
    (tmp_path / "logs/zipped.json.gz").write_bytes(gzip.compress(b"a\nb\n"))
    expected = [
        ("logs/long.json", i, text) for i, text in enumerate(long_file_lines, start=1)
    ]
    expected += [
        ("logs/sub/short.json", 1, "one\rstill one"),
        ("logs/sub/short.json", 2, "two"),
    ]
    expected += [("logs/zipped.json.gz", 1, "a"), ("logs/zipped.json.gz", 2, "b")]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = Source.of(str(tmp_path / "logs")).lines(spark)
        assert to_multiset(lines_df) == to_multiset(expected)
        assert lines_df.rdd.getNumPartitions() > 10
    assert (
        "hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rerunning_compaction_overwrites_the_archive(spark, warehouse, tmp_path):
    write_files(tmp_path, {f"songs/{i % 2}/{i}.json": "x" * 100 for i in range(60)})
    archive = packing.pack_song_files(warehouse, str(tmp_path / "songs"))
    assert (
        packing.pack_song_files(warehouse, Source(str(tmp_path), "songs/1")) == archive
    )
    assert archive.files(spark).count() == 30
    (summary,) = packing.summarize_compacted_files(warehouse).collect()
    assert (summary.folder, summary.n_records, summary.n_bytes) == ("1", 30, 3000)
    assert 1 <= summary.n_packed_files <= packing.MIN_WRITERS
