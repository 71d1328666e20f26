"""Command-line entry point for the corpus jobs."""

from holdfast.catalog import discover_jobs
from holdfast.cli import run_job_cli
from holdfast.llm import jobs as corpus_jobs

if __name__ == "__main__":
    run_job_cli(
        discover_jobs([corpus_jobs]),
        "holdfast.llm",
        "Text corpus preparation on Spark.",
    )
