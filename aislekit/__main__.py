"""Command-line interface: ``python -m aislekit run`` runs the staged workflow, and ``job`` runs a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from aislekit.features.pretrained import PretrainedEncoder
from aislekit.features.text_components import HashedTerms
from aislekit.jobs import discover_jobs
from aislekit.models.tuning import SearchPlan
from aislekit.plans.stages import STAGES, TRAINING_STAGES, StagedRun
from aislekit.schemas import NoLabelsError, SchemaError
from aislekit.session import build_session
from aislekit.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislekit").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, NoLabelsError, SchemaError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aislekit", description="Product classification on Spark."
    )
    parser.add_argument(
        "--master", help="for example local[8]; by default as Spark is configured"
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="train a classifier on raw exports, or classify exports with one"
    )
    run.set_defaults(command=_run_stages)
    run.add_argument(
        "--data-dir",
        required=True,
        help="the folder that the stages write to and read from",
    )
    run.add_argument(
        "--input",
        help="a JSON export, plain or gzip, a folder of them, or a glob pattern",
    )
    run.add_argument(
        "--json-lines",
        action="store_true",
        help="the exports hold a record per line, not one array",
    )
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=TRAINING_STAGES,
        help="default: all but apply",
    )
    run.add_argument(
        "--model-dir",
        help="the data folder of a training run whose model is to be applied",
    )
    run.add_argument(
        "--subsample-size",
        type=int,
        default=SearchPlan.subsample_size,
        help="rows to tune on",
    )
    run.add_argument(
        "--draws", type=int, default=SearchPlan.draws, help="settings to try"
    )
    run.add_argument(
        "--text-model",
        help="a folder with model.onnx and tokenizer.json; default: hashed terms",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip stages whose output is finished and current",
    )

    job = subparsers.add_parser("job", help="run one job on a folder of tables")
    job.set_defaults(command=_run_job)
    job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="one of those that the jobs command lists",
    )
    job.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    job.add_argument(
        "--output-dir",
        required=True,
        help="the folder for the result and all else that the job writes",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_stages(options: argparse.Namespace) -> None:
    plan = SearchPlan(options.subsample_size, options.draws)
    encoder = (
        PretrainedEncoder(options.text_model) if options.text_model else HashedTerms()
    )
    spark = build_session(options.master)
    pipeline = StagedRun(
        spark,
        options.data_dir,
        options.input,
        options.model_dir,
        plan,
        encoder,
        options.json_lines,
    )
    pipeline.run(options.stages, skip_finished=options.resume)


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    write_table(result_df, options.output_dir, f"{options.name}_result").show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}\n    {job.__doc__.splitlines()[0]}")


if __name__ == "__main__":
    sys.exit(main())
