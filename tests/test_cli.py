"""End-to-end tests for the CLI."""

import re
from pathlib import Path

import pytest

from playledger.cli import QUERIES, main
from tests.delivery import write_delivery
from tests.support import to_multiset, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_reset_pack_load_and_query(spark, run, tmp_path):
    events, songs = write_delivery(tmp_path)
    folder = tmp_path / "warehouse"
    run("reset", folder)
    archive = run("pack", folder, "--songs", songs).strip()
    run(
        "load",
        folder,
        "--events",
        events,
        "--songs",
        "songs",
        "--song-archive",
        archive,
        "--whole-decimals",
    )
    run("resume", folder)

    assert "Ann Band" in run("report", folder, "top_artists")
    run(
        "sql",
        folder,
        "SELECT max(duration) AS longest FROM songs",
        "--output",
        tmp_path / "answer",
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "answer"))) == {(219,): 1}
    assert run("obsolete", folder).split() == []
    run("reset", folder)
    assert {
        path.relative_to(folder).parts[0] for path in folder.rglob("*.parquet")
    } == {"packed_song_files"}


def test_stage_predict_export_diff_and_erase(spark, run, tmp_path):
    events, songs = write_delivery(tmp_path)
    folder = tmp_path / "warehouse"
    other_folder = tmp_path / "other"
    run("load", other_folder, "--events", events, "--songs", songs)
    run("reset", folder)
    run("publish", folder, "command_line")
    run("update", folder, "--songs", songs)
    run("live", folder, "songplays", "--events", events)
    assert spark.newSession().table("command_line.songplays").count() == 5
    assert "later.json" in run("stage", folder, "--events", events)
    assert "chance" in run("predict", folder, "churn", "--start", "2018-11-10")
    assert "2018-11-10 01:00:00" in run(
        "predict", folder, "hourly_plays", "--start", "2018-11-10"
    )
    diff_output = run("diff", folder, other_folder)
    assert "users" in diff_output and "songplays" not in diff_output
    run("erase", folder, "--last-seen-before", "2018-12-01")
    run("export", folder, tmp_path / "flat")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "flat")).select("user_id", "artist_name")
    ) == {(4, "Cy"): 1}


def test_stream_update_and_build(run, tmp_path):
    events, songs = write_delivery(tmp_path)
    folder = tmp_path / "warehouse"
    run("stream", folder, "--events", events)
    run("update", folder, "--songs", songs)
    assert "|5 " in run("sql", folder, "SELECT count(*) AS plays FROM songplays")
    assert "is_current" in run("build", folder, "user_level_history")


@pytest.mark.parametrize(
    ("table", "total"), [("live_users", 5), ("hourly_activity", 7)]
)
def test_live_table_is_populated_from_raw_logs(run, tmp_path, table, total):
    events, _ = write_delivery(tmp_path)
    run("live", tmp_path / "warehouse", table, "--events", events)
    assert f"|{total} " in run(
        "sql", tmp_path / "warehouse", f"SELECT sum(n_events) FROM {table}"
    )


def test_failures_exit_with_readable_error_message(run, tmp_path):
    events, songs = write_delivery(tmp_path)
    folder = tmp_path / "warehouse"
    # Synthetic malformed JSON file.
    write_files(tmp_path, {"songs/bad.json": "{"})
    assert "songs/bad.json" in run(
        "check", folder, "--events", events, "--songs", songs
    )
    with pytest.raises(SystemExit, match="do not fit song_staging"):
        run("load", folder, "--events", events, "--songs", songs, "--strict")
    with pytest.raises(SystemExit, match="songplays does not exist"):
        run("report", folder, "top_songs")


def test_every_named_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(QUERIES)


def test_named_query_runs_on_an_input_folder(run, data_dir):
    assert "num_users" in run("query", "users_by_level", data_dir)
