"""Command-line interface. Run ``python -m duecast <job> ...`` or pass this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from duecast.jobs import (
    batches,
    edges,
    histories,
    ingest,
    metric_history,
    prediction,
    profile,
    training,
    words,
)
from duecast.models.search import SEARCH_TYPES
from duecast.models.settings import list_presets
from duecast.operators.splits import SplitRatios
from duecast.streaming.watch import WATCH_KINDS, watch

_PATH_ARGUMENT_HELP = {
    "data": "transactions, as CSV or Parquet",
    "train-data": "what to train on, as CSV or Parquet",
    "val-data": "what to validate on, as CSV or Parquet",
    "batches": "the output folder of the batches job",
    "applications": "loan applications, as CSV or Parquet",
    "word-vectors": "a Parquet table of token and vector",
    "model": "the folder of a trained model or of a search, or a Parquet table of layers",
    "edges": "the output folder of the fit-edges job",
    "folder": "the drop folder",
    "output": "the folder to write to",
}
_COMMANDS_REQUIRING_WORD_VECTORS = ("batches", "transfer")
_MODEL_INPUTS = ("model", "word-vectors", "data")
_APPLICATION_INPUTS = ("applications", "word-vectors", "data")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        "duecast", description="Default-risk modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *path_args: str, show: bool = False
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job, show=show)
        for path_arg in path_args:
            if (
                path_arg == "word-vectors"
                and name not in _COMMANDS_REQUIRING_WORD_VECTORS
            ):
                subparser.add_argument(
                    f"--{path_arg}",
                    default=None,
                    help=f"{_PATH_ARGUMENT_HELP[path_arg]}, unless the model has its own",
                )
            else:
                subparser.add_argument(
                    f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
                )
        if "folder" in path_args:
            subparser.add_argument(
                "--pattern", help="which of the folder's files to read"
            )
        if "model" in path_args:
            subparser.add_argument(
                "--config", help="the settings file that a table of layers fits"
            )
        return subparser

    def add_history_limit_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--min-transactions", type=int, help="leave out clients with fewer rows"
        )
        subparser.add_argument(
            "--max-length", type=int, help="how many of a client's newest rows to keep"
        )

    def add_multi_line_arg(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--multi-line", action="store_true", help="let quoted CSV text span lines"
        )

    for subparser in (
        add_command("ingest", ingest.ingest_exports, "folder", "output"),
        dump_parser := add_command("ingest-dump", ingest.ingest_dump, "data", "output"),
    ):
        subparser.add_argument(
            "--row-limit", type=int, help="keep only this many records, for a trial run"
        )
    add_multi_line_arg(dump_parser)
    add_command("ingest-folder", ingest.ingest_folder, "folder", "output")
    add_command("ingest-archive", ingest.ingest_archive, "folder", "output")
    add_command("describe-archive", ingest.describe_archive, "folder", show=True)

    subparser = add_command("profile", profile.profile_table, show=True)
    subparser.add_argument("--data", required=True, help="any table, as CSV or Parquet")

    subparser = add_command("histories", histories.prepare_histories, "data", "output")
    subparser.add_argument(
        "--column-names",
        type=_parse_name_mapping,
        help="such as client_id=account,txn_date=day",
    )
    add_multi_line_arg(subparser)
    add_history_limit_args(subparser)

    subparser = add_command(
        "refresh", histories.refresh_histories, "data", "output", show=True
    )
    subparser.add_argument(
        "--load-id", required=True, help="names this load; a load is merged only once"
    )

    subparser = add_command("learn-words", words.learn_words, "data", "output")
    subparser.add_argument(
        "--width", type=int, help="how many values a word vector has"
    )

    subparser = add_command(
        "batches", batches.write_batches, "data", "word-vectors", "output"
    )
    subparser.add_argument(
        "--ratios",
        type=_parse_ratios,
        help="train, validation and test shares, such as 0.6,0.2,0.2",
    )
    subparser.add_argument("--train-batch-size", type=int)
    subparser.add_argument("--eval-batch-size", type=int)
    subparser.add_argument("--seed", type=int)
    add_history_limit_args(subparser)

    for subparser in (
        add_command(
            "train",
            training.train,
            "train-data",
            "val-data",
            "word-vectors",
            "output",
            show=True,
        ),
        add_command(
            "train-on-applications",
            training.train_on_applications,
            *_APPLICATION_INPUTS,
            "output",
            show=True,
        ),
        add_command(
            "train-on-batches",
            training.train_on_batches,
            "batches",
            "output",
            show=True,
        ),
    ):
        subparser.add_argument(
            "--config",
            required=True,
            help=f"a settings file, or one of {list_presets()}",
        )

    subparser = add_command(
        "search",
        training.search_settings,
        "train-data",
        "val-data",
        "output",
        show=True,
    )
    subparser.add_argument("--search-type", choices=SEARCH_TYPES)
    subparser.add_argument(
        "--word-vectors",
        help=f"{_PATH_ARGUMENT_HELP['word-vectors']}, if the data are transactions",
    )
    subparser.add_argument(
        "--trials", type=int, help="how many settings a random search tries"
    )
    subparser.add_argument(
        "--tolerance",
        type=float,
        help="the share of its loss that a fit may leave to gain",
    )
    subparser.add_argument("--seed", type=int)

    for subparser in (
        predict_parser := add_command(
            "predict", prediction.predict, *_MODEL_INPUTS, "output"
        ),
        add_command(
            "predict-applications",
            prediction.predict_applications,
            *_MODEL_INPUTS,
            "applications",
            "output",
        ),
    ):
        subparser.add_argument("--batch-size", type=int)
    add_multi_line_arg(predict_parser)
    subparser = add_command(
        "predict-folder",
        prediction.predict_folder,
        "model",
        "word-vectors",
        "folder",
        "output",
    )
    subparser.add_argument(
        "--clean-text",
        action="store_true",
        help="reduce descriptions to letters and digits",
    )
    add_command("evaluate", prediction.evaluate, *_MODEL_INPUTS, show=True)
    add_command("embed", prediction.export_embeddings, *_MODEL_INPUTS, "output")
    subparser = add_command("explain", prediction.explain, *_MODEL_INPUTS, "output")
    subparser.add_argument(
        "--path-points", type=int, help="more of them leave less unexplained"
    )

    for subparser in (
        add_command(
            "transfer",
            training.transfer_encoder,
            *_MODEL_INPUTS,
            "applications",
            "output",
        ),
        add_command(
            "fit-edges", edges.save_edges, "applications", "data", "output", show=True
        ),
    ):
        subparser.add_argument(
            "--before", help="fit only applications made before this date"
        )
    add_command(
        "apply-edges", edges.bucket_histories, "edges", "applications", "data", "output"
    )

    subparser = add_command("export-metrics", metric_history.export_history, "output")
    subparser.add_argument(
        "--data", required=True, help="the metric log, as CSV or Parquet"
    )
    subparser.add_argument("--stage", help="keep only this stage")
    subparser.add_argument(
        "--max-series", type=int, help="refuse a log with more series than this"
    )

    subparser = add_command("watch", watch, "output")
    subparser.add_argument("--kind", required=True, choices=WATCH_KINDS)
    subparser.add_argument("--folder", required=True, help="where the files arrive")
    subparser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when up to date"
    )
    for path_arg in ("model", "word-vectors"):
        subparser.add_argument(
            f"--{path_arg}", help=f"for predictions: {_PATH_ARGUMENT_HELP[path_arg]}"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    result = job(SparkSession.builder.appName("duecast").getOrCreate(), **options)
    if show:
        result.show(result.count(), truncate=False)


def _parse_name_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _parse_ratios(text: str) -> SplitRatios:
    try:
        return SplitRatios(*map(float, text.split(",")))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


if __name__ == "__main__":
    main()
