import pytest

from feedwarden import cli


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
    assert all(job.__doc__ for job in cli.JOBS.values())


def test_freshness_uses_current_time_unless_as_of_is_given(spark, small_dir, tmp_path):
    def get_freshness_statuses(output_name, *options):
        cli.main(
            [
                "latest_ingestion_freshness",
                small_dir,
                "--save",
                str(tmp_path / output_name),
                *options,
            ]
        )
        return {
            row.freshness_status
            for row in spark.read.parquet(str(tmp_path / output_name)).collect()
        }

    assert get_freshness_statuses("now") == {"stale"}
    assert get_freshness_statuses("then", "--as-of", "2025-03-01T00:00") == {"fresh"}
