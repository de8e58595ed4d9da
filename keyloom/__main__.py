"""Run a job from the command line: ``python -m keyloom JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from keyloom.session import build_session

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "keyloom.care",
    "keyloom.forms",
    "keyloom.inventory",
    "keyloom.recipes",
    "keyloom.resources",
    "keyloom.streaming",
)


def find_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for _, module, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def main(
    argv: Sequence[str] | None = None,
    program: str = "keyloom",
    packages: Sequence[str] = JOB_PACKAGES,
) -> None:
    """Run the job specified in ``argv`` and show its result or write it as Parquet."""
    jobs = find_jobs(packages)
    parser = argparse.ArgumentParser(
        prog=f"python -m {program}",
        description=importlib.import_module(program).__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name}: {_get_job_summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--output", help="where a job that stores tables keeps them between runs"
    )
    parser.add_argument("--namespace", help="the catalog namespace to publish views in")
    parser.add_argument(
        "--result", help="write the job's rows to this new folder, as Parquet"
    )
    args = parser.parse_args(argv)

    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; --help lists them")
    job = jobs[args.job]
    cli_options = {"output_dir": args.output, "namespace": args.namespace}
    options = {name: value for name, value in cli_options.items() if value}
    unsupported_options = options.keys() - inspect.signature(job).parameters.keys()
    if "output_dir" in unsupported_options:
        parser.error(f"{args.job} stores no tables; use --result to keep its rows")
    if "namespace" in unsupported_options:
        parser.error(f"{args.job} takes no namespace")

    result = job(build_session(), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    has_job_signature = (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
    return has_job_signature and not function.__name__.startswith("_")


def _get_job_summary(job: Job) -> str:
    return (
        inspect.getdoc(job).splitlines()[0].replace("``", "").replace("%", " percent")
    )


if __name__ == "__main__":
    main()
