"""Test that text partition size stays constant as the corpus grows."""

import re

from platecast.operators import joins
from platecast.plans.text import corpus
from platecast.sources.tables import Tables
from tests.test_scale import get_physical_plan


def test_partition_count_scales_with_corpus_size(spark, folder_of, monkeypatch):
    tables = Tables(spark, folder_of("town"))
    for gigabytes in (4, 24):
        monkeypatch.setattr(joins, "source_bytes", lambda _, size=gigabytes << 30: size)
        for texts_df in (corpus.texts(tables), corpus.review_texts(tables)):
            assert re.findall(
                r"Exchange hashpartitioning\(\S+ (\d+)\)", get_physical_plan(texts_df)
            ) == [str(256 * gigabytes)]
