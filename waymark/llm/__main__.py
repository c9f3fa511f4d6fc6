"""CLI for the corpus jobs: `python -m waymark.llm JOB --source FOLDER [options]`."""

from collections.abc import Sequence

from waymark import cli
from waymark.jobs import discover_jobs
from waymark.llm import jobs

CORPUS_JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job."""
    cli.main(argv, CORPUS_JOBS)


if __name__ == "__main__":
    main()
