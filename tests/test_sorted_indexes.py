"""Tests that sort parallelism for the streaming search indexes scales with index size."""

from reelrank.operators.tfidf import SortedTextIndex, TextIndex
from reelrank.operators.titles import TitleIndex


def test_sort_task_count_scales_with_index_size(spark, monkeypatch):
    monkeypatch.setattr("reelrank.plans.joins.ROWS_PER_TASK", 1000)
    title_index = TitleIndex.build(
        spark.range(100).selectExpr("id AS movie_id", "md5(string(id)) AS title")
    )
    weights = spark.range(15_000).selectExpr(
        "id div 3 AS movie_id", "string(id % 999) AS term", "2L df", "1D weight"
    )
    text_index = SortedTextIndex.of(TextIndex(None, None, weights))
    assert [
        len(df.inputFiles())
        for df in (title_index.grams, text_index.by_movie, text_index.by_term.weights)
    ] == [15] * 3
