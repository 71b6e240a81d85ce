import pytest

from reelfold import cli
from reelfold.jobs.registry import discover_jobs
from tests.made_up import OLD_TIMESTAMP, RECENT_TIMESTAMP, film, uid, write_tables


def test_help_lists_indexer_and_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"indexer", *discover_jobs()} <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    input_dir = write_tables(
        tmp_path / "in",
        film_work=[film(1), film(2), film(3, modified=RECENT_TIMESTAMP)],
    )
    result_dir = str(tmp_path / "result")
    since = f"{OLD_TIMESTAMP.isoformat()},{uid(1)}"
    options = ["--since", since, "--batch-size", "1"]
    cli.main(
        ["change_batch", "--data-dir", input_dir, "--result", result_dir, *options]
    )
    assert [row.id for row in spark.read.parquet(result_dir).collect()] == [uid(2)]
