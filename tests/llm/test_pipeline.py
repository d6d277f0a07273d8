"""The whole pipeline over tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline
from marquee.llm.queries import table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_pipeline_fills_whole_sequences(spark, folder):
    sequences, ids = defaultdict(list), {r.doc_id for r in table(spark, folder, "documents").collect()}
    for r in corpus_pipeline.run(spark, folder).collect():
        assert r.doc_id in ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sequences
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_stages_keep_the_columns_and_drop_copies(spark, folder):
    docs = table(spark, folder, "documents")
    unique = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    texts = [(r.text or "").encode().lower() for r in unique.collect()]
    assert unique.columns == docs.columns and len(texts) == len(set(texts))
    assert set(texts) == {(r.text or "").encode().lower() for r in docs.collect()}
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, unique, folder).columns == docs.columns
