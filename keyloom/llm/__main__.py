"""Run a job from the command line: ``python -m keyloom.llm JOB DATA_DIR``."""

from keyloom.__main__ import main

if __name__ == "__main__":
    main(program="keyloom.llm", packages=["keyloom.llm"])
