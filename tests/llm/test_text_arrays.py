"""Tests that texts are passed to tasks in size-limited Arrow batches without being split."""

import pyarrow.compute as pc

from reelrank.llm.text_arrays import BATCH_BYTES, BATCH_SETTING, filter_texts, map_texts
from tests.llm.support import documents, collect_sorted


def test_texts_larger_than_batch_size_are_not_split(spark):
    session = spark.newSession()
    sizes = [3, 2 * BATCH_BYTES, 0, BATCH_BYTES, 5]
    docs = documents(session, ["x" * size for size in sizes]).coalesce(1)
    actual_sizes = map_texts(
        docs, lambda texts: {"size": pc.binary_length(texts)}, "size int"
    )
    assert session.conf.get(BATCH_SETTING) == str(BATCH_BYTES)
    assert collect_sorted(actual_sizes) == list(enumerate(sizes))
    long_docs = filter_texts(docs, lambda texts: pc.binary_length(texts).to_numpy() > 4)
    assert collect_sorted(long_docs.select("doc_id")) == [(1,), (3,), (4,)]


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1m")
    map_texts(
        documents(session, ["x"]),
        lambda texts: {"size": pc.binary_length(texts)},
        "size int",
    )
    assert session.conf.get(BATCH_SETTING) == "1m"
