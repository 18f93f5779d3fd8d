"""Tests comparing title search with Python's ``in``. Synthetic titles use a small alphabet so near misses are common."""

from random import Random

from reelrank.jobs.titles import suggest_titles
from reelrank.operators.requests import as_requests
from reelrank.operators.titles import TitleIndex, find_titles
from tests.support import write_tables


def test_find_titles_returns_exact_substring_matches_without_duplicates(either_spark):
    rng = Random(5)
    alphabet = "aAb Σİ🎬"
    titles = [
        "".join(rng.choices(alphabet, [6, 2, 6, 1, 1, 1, 1], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    substrings = [
        title[start : start + rng.randint(1, 30)]
        for title in titles
        for start in (0, rng.randint(0, 9))
    ]
    queries = [
        rng.choice(["", "a", "b"]) + substring + rng.choice(["", "", "b"])
        for substring in substrings
    ]

    catalog = either_spark.createDataFrame(
        enumerate(titles), "movie_id bigint, title string"
    )
    requests = either_spark.createDataFrame(
        enumerate(queries), "request_id bigint, movie_name string"
    )
    for batch in (requests, requests.filter("request_id < 100")):
        texts = {row.movie_name.lower() for row in batch.collect()} - {""}
        expected = [
            (text, movie_id)
            for text in texts
            for movie_id, title in enumerate(titles)
            if text in title.lower()
        ]
        assert sorted(find_titles(catalog, as_requests(batch)).collect()) == sorted(
            expected
        )
    assert sorted(
        find_titles(TitleIndex.build(catalog), as_requests(batch)).collect()
    ) == sorted(expected)


def substring_distance(text: str, title: str) -> int:
    """Return the minimum Levenshtein distance between ``text`` and any substring of ``title``."""
    row = [0] * (len(title) + 1)
    for text_char in text:
        prev_row, row = row, [row[0] + 1]
        for column, title_char in enumerate(title):
            row.append(
                min(
                    prev_row[column] + (text_char != title_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_suggest_titles_matches_brute_force_edit_distance(either_spark, tmp_path):
    rng, alphabet = Random(6), "abcB éè%🎬"
    titles = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(150)
    ] + ["abcabcabcabc"] * 12
    queries = ["abcabxabcabc", "abcabcabcabcxx", "xxx"]
    for title in titles:
        chars = list(title[rng.randint(0, 5) :][: rng.randint(3, 30)])
        for position in rng.choices(range(len(chars) + 1), k=rng.randint(1, 3)):
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        queries.append("".join(chars))
    searches = list(enumerate([*queries, queries[0].upper(), None]))
    input_dir = write_tables(
        tmp_path, movies=list(enumerate([*titles, None])), searches=searches * 2
    )

    texts = [text.lower() for text in [*queries, queries[0]]]
    expected = []
    for text in set(texts):
        distances = sorted(
            (substring_distance(text, title.lower()), movie_id)
            for movie_id, title in enumerate(titles)
        )
        matches = [
            pair
            for pair in distances
            if distances[0][0] and pair[0] <= min(2, len(text) / 4)
        ][:10]
        expected += [
            (text, rank, movie_id, titles[movie_id], distance, texts.count(text))
            for rank, (distance, movie_id) in enumerate(matches, 1)
        ]
    assert len(expected) > 100 and sorted(
        suggest_titles(either_spark, input_dir).collect()
    ) == sorted(expected)
