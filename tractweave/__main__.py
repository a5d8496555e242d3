"""Run one job: ``python -m tractweave JOB DATA_DIR``, or submit this file with ``spark-submit``."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from tractweave.session import build_session
from tractweave.settings import Settings

JOB_MODULES = (
    "features",
    "publishing",
    "ingest",
    "geometry",
    "census",
    "businesses",
    "crime",
    "prices",
    "profiles",
    "updates",
    "streams",
)


def find_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [
        importlib.import_module(f"tractweave.jobs.{name}") for name in JOB_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="tractweave",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--output-dir",
        help="where the job stores its tables, or finds those of an earlier build",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with settings that differ from the defaults",
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)

    options = dict(args.set)
    if args.output_dir:
        options["output_dir"] = args.output_dir
    if args.settings:
        options["settings"] = Settings.from_json(
            args.settings.read_text(encoding="utf-8")
        )
    supported_options = list(inspect.signature(jobs[args.job]).parameters)[2:]
    if not set(options) <= set(supported_options):
        parser.error(
            f"{args.job} takes only these options: {', '.join(supported_options) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tractweave").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(200, truncate=60)


if __name__ == "__main__":
    main()
