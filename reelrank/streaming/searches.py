"""Streaming jobs over the title search log, deduplicated by ``search_id``. Results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelrank.functions.text import search_text
from reelrank.jobs.content import plot_index
from reelrank.operators.recommenders import closest_to_seeds
from reelrank.operators.requests import DEFAULT_TOP_K, as_requests
from reelrank.operators.tfidf import SortedTextIndex
from reelrank.operators.titles import TitleIndex, find_titles, resolve_seeds
from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.staging import stage
from reelrank.sources.store import Commit
from reelrank.sources.tables import Tables
from reelrank.streaming.runs import StreamRun


def _read_searches(tables: Tables, run: StreamRun) -> DataFrame:
    return tables.stream("searches", run.files_per_batch).dropDuplicates(["search_id"])


def stream_recommend_similar(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun = StreamRun(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Append the top ``k`` movies by plot similarity to ``answers`` for each search that matches a movie.

    The title and plot indexes are built once per run and reused across batches. A small batch reads only the
    weights of the terms in its seed movies.
    """
    tables = Tables(spark, data_dir)
    sorted_plot_index, title_index = run_concurrently(
        spark,
        lambda: SortedTextIndex.of(plot_index(tables)),
        lambda: TitleIndex.build(tables["movies"]),
    )

    def process_batch(searches: DataFrame, commit: Commit) -> None:
        resolved_df = stage(
            resolve_seeds(title_index, as_requests(searches, k, id_col="search_id"))
        )
        batch_index = sorted_plot_index.around(
            resolved_df.select(col("seed_id").alias("movie_id")).dropna()
        )
        commit.write(
            "answers",
            closest_to_seeds(batch_index, resolved_df).withColumnRenamed(
                "request_id", "search_id"
            ),
        )

    return run.commit_batches(_read_searches(tables, run), process_batch).read_appended(
        "answers"
    )


def stream_unmatched_searches(
    spark: SparkSession, data_dir: str, run: StreamRun = StreamRun()
) -> DataFrame:
    """Maintain counts in ``unmatched`` of search strings that no title contains, to identify gaps in the catalog."""
    tables = Tables(spark, data_dir)
    title_index = TitleIndex.build(tables["movies"])
    day = col("searched_at").cast("date")
    search_counts = (
        _read_searches(tables, run)
        .filter(col("movie_name") != "")
        .groupBy(search_text("movie_name").alias("text"))
        .agg(
            count("*").alias("n_searches"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )

    def process_batch(updated_counts: DataFrame, commit: Commit) -> None:
        matched_df = find_titles(title_index, updated_counts).select("text").distinct()
        unmatched_df = updated_counts.join(
            matched_df, "text", "left_anti"
        ).withColumnRenamed("text", "search_text")
        commit.upsert("unmatched", unmatched_df, ["search_text"])

    return run.commit_batches(
        search_counts, process_batch, output_mode="update"
    ).read_keyed("unmatched", ["search_text"])
