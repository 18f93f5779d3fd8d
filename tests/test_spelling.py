"""Tests that fuzzy title matching prunes candidates before computing edit distances. All titles are synthetic."""

from reelrank.jobs.titles import suggest_titles
from reelrank.operators import spelling
from tests.support import create_df, write_tables
from tests.test_footprints import session_with_limits, record_calls


def test_context_filter_prunes_titles_sharing_only_a_common_ngram(spark, monkeypatch):
    join_calls = record_calls(monkeypatch, spelling, "join_many_to_many")
    title_expr = "concat(if(id = 7, 'Quiet Harbor', 'Night Owls'), ' (1996)') AS title"
    catalog = spark.range(500).selectExpr("id AS movie_id", title_expr)
    actual = spelling.find_fuzzy_matches(
        catalog, create_df(spark, [("quet harbr (1996)",)], "text string")
    )
    assert actual.collect() == [("quet harbr (1996)", 7, 2)]
    [(title_ngrams, query_segments, join_key)] = join_calls
    candidates = title_ngrams.join(query_segments, join_key)
    filtered = candidates.filter(
        spelling._count_mismatches("left") + spelling._count_mismatches("right") <= 2
    )
    assert candidates.count() >= 500 and {
        row.movie_id for row in filtered.collect()
    } == {7}


def test_max_edit_distance_is_reduced_once_lowest_ids_fill_top_k(
    spark, tmp_path, monkeypatch
):
    join_calls = record_calls(monkeypatch, spelling, "join_many_to_many")
    movies = [(movie_id, "harbor lights") for movie_id in range(200)] + [
        (200, "harxor lights")
    ]
    input_dir = write_tables(
        tmp_path, movies=movies, searches=[(0, "hurbor"), (1, "harxor lighxs")]
    )
    actual = suggest_titles(
        session_with_limits(spark, group_rows=100), input_dir, k=2
    ).drop("title", "n_searches")
    expected = [
        ("harxor lighxs", 1, 200, 1),
        ("harxor lighxs", 2, 0, 2),
        ("hurbor", 1, 0, 1),
        ("hurbor", 2, 1, 1),
    ]
    assert sorted(actual.collect()) == expected
    assert (
        join_calls[-1][1].select("text", "errors").collect()
        == [("harxor lighxs", 1)] * 2
    )
