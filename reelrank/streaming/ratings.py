"""Streaming jobs over new ratings. Each ``event_id`` is counted once, and results do not depend on arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from reelrank.functions.exact_sums import (
    as_scaled_integer,
    divide_exact_sum,
    collect_partial_sums,
)
from reelrank.functions.ratings import RATING_KEY_COLS, is_usable
from reelrank.operators.accuracy import squared_error
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.factor_model import FactorModel, explode_features, vector_size
from reelrank.operators.latest_ratings import latest_per_pair, rating_changes
from reelrank.operators.least_squares import add_moments, solve, user_moments
from reelrank.operators.ratings import RATING_COLUMNS, append, usable
from reelrank.operators.requests import DEFAULT_TOP_K
from reelrank.plans.joins import stage_sorted, lookup_join, semi_join, push_down_keys
from reelrank.plans.ranking import top_k
from reelrank.plans.staging import scratch_path, stage
from reelrank.sources.store import Commit
from reelrank.sources.tables import Tables
from reelrank.streaming.runs import (
    StreamRun,
    add_to_totals,
    await_all,
    with_stored_rows,
)

SUM_KEYS = ["movie_id", "scale"]


def _read_valid_events(tables: Tables, run: StreamRun) -> DataFrame:
    return (
        tables.stream("new_ratings", run.files_per_batch)
        .filter(is_usable())
        .dropDuplicates(["event_id"])
    )


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, run: StreamRun = StreamRun()
) -> DataFrame:
    """Write valid events to ``events`` and invalid ones to ``quarantine``, deduplicated and partitioned by day."""
    tables = Tables(spark, data_dir)
    output_dir = run.output_dir or scratch_path(spark)
    day = col("received_at").cast("date").alias("received_day")
    reason = (
        when(isnull("user_id") | isnull("movie_id"), "missing_id")
        .otherwise("bad_rating")
        .alias("reason")
    )
    invalid_df = (
        tables.stream("new_ratings", run.files_per_batch)
        .filter(~is_usable())
        .dropDuplicates(["event_id"])
    )
    sinks = {
        "events": _read_valid_events(tables, run).select("*", day),
        "quarantine": invalid_df.select("*", reason, day),
    }
    queries = [
        run.start(
            spark,
            df.writeStream.format("parquet")
            .partitionBy("received_day")
            .option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoint/{name}",
        )
        for name, df in sinks.items()
    ]
    await_all(queries)
    ingested_df = spark.read.schema(sinks["events"].schema).parquet(
        f"{output_dir}/events"
    )
    return ingested_df.select("event_id", *RATING_COLUMNS, "received_day")


def stream_movie_stats(
    spark: SparkSession, data_dir: str, run: StreamRun = StreamRun()
) -> DataFrame:
    """Maintain each movie's rater count and mean rating in ``movie_stats`` as users add and update ratings.

    A newer rating retracts the user's previous one from the totals, so a movie's ratings are never rescanned. Totals
    are stored as integers in ``rating_sums``, so correcting even a huge rating leaves no floating-point error.
    """

    def process_batch(events: DataFrame, commit: Commit) -> None:
        incoming = stage(latest_per_pair(events))
        existing = incoming.limit(0)
        if commit.version:
            existing = commit.store.read_matching(
                "current_ratings", RATING_KEY_COLS, incoming.select(*RATING_KEY_COLS)
            )
        changes = stage(rating_changes(incoming, existing))
        commit.upsert(
            "current_ratings", changes.drop("previous_rating"), RATING_KEY_COLS
        )
        combined_df = with_stored_rows(
            commit,
            "rating_sums",
            SUM_KEYS,
            _compute_sum_deltas(events, changes),
            "movie_id",
        )
        count_exprs = F.sum("n_users").alias("n_users"), F.sum("n_events").alias(
            "n_events"
        )
        sums = stage(
            combined_df.groupBy(*SUM_KEYS).agg(
                F.sum("units").alias("units"), *count_exprs
            )
        )
        commit.upsert("rating_sums", sums, SUM_KEYS)
        totals = sums.groupBy("movie_id").agg(
            collect_partial_sums().alias("parts"), *count_exprs
        )
        stats = totals.select(
            "movie_id",
            "n_users",
            divide_exact_sum(col("parts"), col("n_users")).alias("mean_rating"),
            (col("n_events") - col("n_users")).alias("n_replaced"),
        )
        commit.upsert("movie_stats", stats, ["movie_id"])

    store = run.commit_batches(
        _read_valid_events(Tables(spark, data_dir), run), process_batch
    )
    return store.read_keyed("movie_stats", ["movie_id"])


def _compute_sum_deltas(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``rating_sums`` deltas that count each event, add new ratings and retract replaced ones."""

    def build_deltas(
        df: DataFrame, rating: Column, n_users: int, n_events: int
    ) -> DataFrame:
        count_exprs = lit(n_users).cast("long").alias("n_users"), lit(n_events).cast(
            "long"
        ).alias("n_events")
        return df.filter(rating.isNotNull()).select(
            "movie_id", *as_scaled_integer(rating), *count_exprs
        )

    rating_deltas = build_deltas(changes, col("rating"), 1, 0).union(
        build_deltas(changes, -col("previous_rating"), -1, 0)
    )
    return build_deltas(events, lit(0.0), 0, 1).union(rating_deltas)


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, run: StreamRun = StreamRun()
) -> DataFrame:
    """Track the stored model's RMSE and cold-start drop count in ``daily_rmse``, by rating date."""
    tables = Tables(spark, data_dir)
    model = FactorModel.in_service(tables)

    def process_batch(events: DataFrame, commit: Commit) -> None:
        increments = (
            model.predict(events, keep_unknown=True)
            .groupBy(col("rated_at").cast("date").alias("rated_day"))
            .agg(
                count("prediction").alias("n_scored"),
                count_if(isnull("prediction")).alias("n_dropped"),
                F.sum(squared_error()).alias("squared_error"),
            )
        )
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        daily_metrics = add_to_totals(
            commit, "daily_rmse", "rated_day", increments
        ).withColumn("rmse", rmse)
        commit.upsert("daily_rmse", daily_metrics, ["rated_day"])

    store = run.commit_batches(
        _read_valid_events(tables, run).dropna(subset="rated_at"), process_batch
    )
    return store.read_keyed("daily_rmse", ["rated_day"]).drop("squared_error")


def stream_user_factors(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun = StreamRun(),
    reg_param: float = AlsSettings.reg_param,
) -> DataFrame:
    """Refresh a user's vector in ``user_factors`` whenever they rate a movie, keeping the movie vectors fixed.

    The rating history is sorted by user once per run, and a user's history is read when they first appear. Later
    updates use their stored moments instead, so the cost does not grow with their history. A small batch reads only
    the vectors of the movies it contains. Returns one row per vector element.
    """
    tables = Tables(spark, data_dir)
    movie_factors = stage_sorted(tables["movie_factors"], "movie_id")
    history = usable(tables["ratings"])
    rank = vector_size(movie_factors)
    sorted_history = stage_sorted(history, "user_id", history.count())

    def get_movie_factors(ratings: DataFrame) -> DataFrame:
        return push_down_keys(movie_factors, ratings, "movie_id")

    def process_batch(events: DataFrame, commit: Commit) -> None:
        new_users = (
            lookup_join(
                events, get_movie_factors(events).select("movie_id"), "movie_id"
            )
            .select("user_id")
            .distinct()
        )
        if commit.version:
            existing_users = commit.store.read_matching(
                "user_factors", ["user_id"], new_users
            )
            new_users = new_users.join(existing_users, "user_id", "left_anti")
        ratings = stage(append(semi_join(sorted_history, stage(new_users)), events))
        moment_deltas = user_moments(ratings, get_movie_factors(ratings))
        moments = stage(
            add_moments(
                with_stored_rows(commit, "moments", ["id"], moment_deltas, "id"), rank
            )
        )
        commit.upsert("moments", moments, ["id"])
        commit.upsert(
            "user_factors",
            solve(moments, rank, reg_param).withColumnRenamed("id", "user_id"),
            ["user_id"],
        )

    store = run.commit_batches(_read_valid_events(tables, run), process_batch)
    return explode_features(store.read_keyed("user_factors", ["user_id"])).select(
        "user_id", "position", "value", "n_ratings"
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun = StreamRun(),
    k: int = DEFAULT_TOP_K,
    window_days: int = 7,
) -> DataFrame:
    """Maintain the top ``k`` catalog movies by rater count in ``trending``, over windows that slide by one day.

    The state store holds a count per movie and window. Counts only increase, so a window's new top ``k`` can be
    computed from its previous top ``k`` and the movies whose count changed in the batch.
    """
    tables = Tables(spark, data_dir)
    day = col("rated_at").cast("date")
    window_counts = (
        tables.stream("new_ratings", run.files_per_batch)
        .filter(is_usable())
        .select(
            explode(sequence(date_sub(day, window_days - 1), day)).alias(
                "window_start"
            ),
            *RATING_KEY_COLS,
        )
        .dropDuplicates()
        .groupBy("window_start", "movie_id")
        .agg(count("*").alias("n_users"))
    )
    keys = ["window_start", "rank"]

    def process_batch(updated_counts: DataFrame, commit: Commit) -> None:
        catalog_counts = updated_counts.join(tables["movies"], "movie_id", "left_semi")
        candidates = (
            with_stored_rows(commit, "trending", keys, catalog_counts, "window_start")
            .groupBy("window_start", "movie_id")
            .agg(F.max("n_users").alias("n_users"))
        )
        commit.upsert(
            "trending",
            top_k(candidates, ["window_start"], [desc("n_users"), "movie_id"], k),
            keys,
        )

    store = run.commit_batches(window_counts, process_batch, output_mode="update")
    return store.read_keyed("trending", keys).select(*keys, "movie_id", "n_users")
