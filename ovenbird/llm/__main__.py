"""Run a corpus job: ``python -m ovenbird.llm JOB --data-dir FOLDER``."""

from ovenbird.cli import main

if __name__ == "__main__":
    main(modules=["llm.jobs"])
