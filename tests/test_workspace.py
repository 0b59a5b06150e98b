"""Where jobs write, and the command line."""

from rivulet.workspace import run_folder, shared_root


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    root = shared_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/") == shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(f"{root}/rivulet/job/")


def test_command_line_runs_a_job(spark, data_dir, scratch, capsys):
    import os

    from rivulet.__main__ import jobs, main

    assert {"word_count_folder", "as_of_enrich", "stream_window_join"} <= set(jobs())
    assert main(["--list"], spark) == 0
    assert "word_count_folder:" in capsys.readouterr().out
    out = f"{scratch}/out"
    assert main(["actions_per_user", os.path.join(data_dir, "sf0.001"), out], spark) == 0
    assert spark.read.parquet(out).columns == ["user_id", "cnt"]
