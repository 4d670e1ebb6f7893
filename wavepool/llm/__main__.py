"""CLI entry point for the corpus jobs: ``python -m wavepool.llm JOB --input FOLDER --output FOLDER``."""

from wavepool.cli import main
from wavepool.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        purpose="Prepare a training corpus on Spark.",
    )
