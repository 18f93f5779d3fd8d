"""Schemas and readers for the movie-rating source tables, stored as ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.csv_files import read_csv

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string, credits string, overview string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "new_ratings": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "requests": "request_id bigint, movie_name string, choice int, top_k int, requested_at timestamp_ntz",
    "searches": "search_id bigint, movie_name string, choice int, searched_at timestamp_ntz",
    "movie_csv": "line_id bigint, file_name string, line string",
    "rating_csv": "line_id bigint, file_name string, line string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "stop_words": "word string",
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``SCHEMAS`` from one directory. Each may be a single file or a directory of files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(self.path(f"{{{name}}}"))


def read_location(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a table with any schema: CSV with a header if the path ends in ``.csv`` or ``.csv.gz``, else Parquet."""
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_csv(spark, path, multiline=multiline)
    return spark.read.parquet(path)
