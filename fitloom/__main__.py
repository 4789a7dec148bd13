"""Run a job from the command line: ``python -m fitloom JOB INPUT_DIR OUTPUT_DIR [--set NAME=VALUE]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from fitloom.plans.catalogue import all_jobs
from fitloom.plans.outputs import Outputs
from fitloom.runtime.session import build_session
from fitloom.runtime.storage import scratch_scope


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run a job and write its result as Parquet to the output directory, alongside its reports and models."""
    jobs = jobs or all_jobs()
    jobs_help = "\n".join(
        f"  {name}: {inspect.getdoc(job_fn).splitlines()[0]}"
        for name, job_fn in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="fitloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "input_dir", help="the folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("output_dir", help="where the result, reports and models go")
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    args = parser.parse_args(argv)

    job_fn, options = jobs[args.job], dict(args.set)
    supported_options = list(inspect.signature(job_fn).parameters)[2:]
    if unknown_options := options.keys() - set(supported_options):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    if "output_dir" in supported_options:
        options["output_dir"] = args.output_dir
    spark = build_session()
    with scratch_scope(spark):
        result_df = job_fn(spark, args.input_dir, **options)
        path = Outputs(spark, args.output_dir, args.job).unused_path("result")
        result_df.write.parquet(path)
    print(path)


if __name__ == "__main__":
    main()
