"""Command-line interface: run a job on a directory of tables, or get recommendations directly from CSV files."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank import jobs, streaming
from reelrank.jobs.content import answer_by_text_from_csv
from reelrank.jobs.favorites import answer_by_ratings_from_csv
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.requests import (
    DEFAULT_TOP_K,
    Answers,
    as_requests,
    create_single_request,
)
from reelrank.operators.titles import list_title_matches
from reelrank.plans.staging import stage_and_count
from reelrank.streaming.runs import StreamRun

MAX_DISPLAYED_MATCHES = 100
BLOCKS_HELP = "the tasks that share a fit; allow one per four million ratings"


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in ``jobs`` and ``streaming`` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result, which is otherwise printed",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    similar = add_command(
        "similar",
        "Recommend movies whose text is like that of a title, from CSV files.",
        _similar,
    )
    similar.add_argument("path", help="a CSV file of movies, or a folder of them")
    similar.add_argument("--title-col", default="title")
    similar.add_argument("--feature-cols", nargs="+", default=["genres"])
    similar.add_argument(
        "--choice",
        type=int,
        default=1,
        help="which of several matching titles is meant",
    )
    similar.add_argument(
        "--stop-words",
        type=_read_words,
        metavar="FILE",
        help="the words to ignore, one per line",
    )
    favorite = add_command(
        "favorite",
        "Recommend what the fans of a title also like, from CSV files.",
        _favorite,
    )
    favorite.add_argument(
        "base_folder", help="the folder that holds the movie and rating files"
    )
    favorite.add_argument("--movie-file", default="movies.csv")
    favorite.add_argument("--rating-file", default="ratings.csv")
    favorite.add_argument(
        "--sample-fraction", type=float, help="train on this share of the ratings only"
    )
    favorite.add_argument(
        "--rank",
        type=int,
        default=AlsSettings.n_factors,
        help="the length of the learned vectors",
    )
    favorite.add_argument("--iterations", type=int, default=AlsSettings.n_iterations)
    favorite.add_argument("--reg-param", type=float, default=AlsSettings.reg_param)
    favorite.add_argument(
        "--blocks", type=int, default=AlsSettings.n_blocks, help=BLOCKS_HELP
    )
    for subparser in (similar, favorite):
        subparser.add_argument("title", help="a title, or a piece of one")
        subparser.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)

    for name, job in available_jobs().items():
        params = inspect.signature(job).parameters
        subparser = add_command(
            name,
            job.__doc__.splitlines()[0],
            _wrap_streaming_job(job) if "run" in params else job,
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        if params.keys() & {"output_dir", "run"}:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="where the job keeps the tables that it stores",
            )
        for option in params.keys() & {"settings", "grid"}:
            if hasattr(default := params[option].default, "n_blocks"):
                with_blocks = partial(_with_blocks, default)
                subparser.add_argument(
                    "--blocks",
                    dest=option,
                    type=with_blocks,
                    default=default,
                    help=BLOCKS_HELP,
                )
        if "run" in params:
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--poll-interval",
                help='keep running and poll this often, as in "1 minute"',
            )
    return parser


def _read_words(path: str) -> list[str]:
    return Path(path).read_text(encoding="utf-8").lower().split()


def _with_blocks[Settings](settings: Settings, n_blocks: str) -> Settings:
    return replace(settings, n_blocks=int(n_blocks))


def _show_matches(
    results: Answers, request: DataFrame, choice: int | None = None
) -> None:
    """Print a numbered list of matching titles and flag the ones used: either all of them or the selected one."""
    matches, n_matches = stage_and_count(
        list_title_matches(results.catalog, as_requests(request))
    )
    is_used = (
        lit(True) if choice is None or n_matches == 1 else col("match_number") == choice
    )
    flagged_matches = matches.select(
        "match_number", "title", is_used.alias("used")
    ).orderBy("match_number")
    flagged_matches.show(max(MAX_DISPLAYED_MATCHES, choice or 0), truncate=False)


def _similar(
    spark: SparkSession, title: str, choice: int, **options: object
) -> DataFrame:
    request = create_single_request(spark, title, choice)
    results = answer_by_text_from_csv(spark, requests=request, **options)
    _show_matches(results, request, choice)
    return results.recommendations.orderBy("rank")


def _favorite(
    spark: SparkSession,
    title: str,
    rank: int,
    iterations: int,
    reg_param: float,
    blocks: int,
    **options: object,
) -> DataFrame:
    request = create_single_request(spark, title)
    settings = AlsSettings(rank, iterations, reg_param, n_blocks=blocks)
    results = answer_by_ratings_from_csv(
        spark, requests=request, settings=settings, **options
    )
    _show_matches(results, request)
    return results.recommendations.orderBy("rank")


def _wrap_streaming_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda spark, data_dir, **options: job(spark, data_dir, StreamRun(**options))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by ``spark-submit`` or the environment."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    result_path = options.pop("result")
    n_rows = options.pop("rows")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    result = handler(SparkSession.builder.appName("reelrank").getOrCreate(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(max(n_rows, options.get("top_k", 0)), truncate=False)
