"""Run a job from the command line: ``python -m platecast <job> <data folder> [--out <folder>]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from platecast import plans
from platecast.session import build_session
from platecast.sources.workspace import Workspace


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in :mod:`platecast.plans` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            params = [
                p
                for p in inspect.signature(function).parameters.values()
                if p.kind is not p.VAR_KEYWORD
            ]
            required = [p.name for p in params if p.default is p.empty]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its first rows. With ``--out``, write its outputs and ``result`` to that directory."""
    jobs = find_jobs()
    summaries = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "platecast",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of the source tables")
    parser.add_argument(
        "--out",
        help="the folder to write to; give the same one again to resume a stopped run",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platecast").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.data_dir, **job_kwargs)
    (Workspace(spark, args.out).save("result", result) if args.out else result).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
