import pytest

from curul import cli
from curul.jobs import find_jobs
from curul.plans.dashboard.panels import president_vote_share
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in find_jobs())


def test_output_option_writes_result_as_parquet(spark, odd, tmp_path):
    output = str(tmp_path / "shares")
    assert cli.main(["president_vote_share", odd, "--output", output]) == 0
    assert_rows(
        spark.read.parquet(output),
        collect_sorted_rows(president_vote_share(spark, odd)),
    )


def test_failed_check_returns_nonzero_exit_code(odd, capsys):
    assert cli.main(["strict_cast_report", odd, "--strict"]) == 1
    assert "checks failed" in capsys.readouterr().err
