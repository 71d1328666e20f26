from __future__ import annotations

import runpy
from pathlib import Path

from holdfast.catalog import discover_jobs
from holdfast.llm import jobs as corpus_jobs


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert [
        job for job in discover_jobs([corpus_jobs]) if f"`{job}`" not in readme
    ] == []


def test_cli_prints_and_writes_job_result(small, store, output, capsys, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["holdfast.llm", "quality_verdicts", small, "--output", output]
    )
    runpy.run_module("holdfast.llm", run_name="__main__")
    assert (
        store.read("results/quality_verdicts").count() > 0
        and "rejected_by" in capsys.readouterr().out
    )
