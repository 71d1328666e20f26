from __future__ import annotations

from pathlib import Path

import pytest

from holdfast import cli
from holdfast.catalog import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in discover_jobs() if f"`{job}`" not in readme] == []


@pytest.mark.parametrize("job", ["portfolio_overview", "satisfaction_score_audit"])
def test_job_prints_and_writes_result(spark, small, store, output, capsys, job):
    cli.main([job, small, "--output", output])
    result_df = store.read(f"results/{job}")
    assert result_df.count() > 0 and result_df.columns[1] in capsys.readouterr().out


def test_rejects_conf_without_value(small, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["portfolio_overview", small, "--conf", "spark.sql.shuffle.partitions"]
        )
    assert "NAME=VALUE" in capsys.readouterr().err
