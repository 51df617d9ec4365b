"""Test topic model fitting from streamed batches."""

import numpy as np

from platecast.operators.learning.topic_model import fit_topics
from platecast.sources.storage import materialize


def test_recovers_known_topics_regardless_of_partitioning(table):
    # Synthetic data: documents use either terms 0 to 2 or terms 3 to 5, and one is empty.
    documents = [([0, 1, 2], [6, 3, 1]), ([3, 4, 5], [2, 2, 6])] * 20 + [([], [])]
    documents_df = materialize(
        table("indices array<int>, counts array<int>", *documents)
    )
    model = fit_topics(documents_df.coalesce(1), 6, 2, 6, seed=1)
    sorted_topics = model[:, np.argsort(-model[0])].T
    np.testing.assert_allclose(
        sorted_topics, [[0.6, 0.3, 0.1, 0, 0, 0], [0, 0, 0, 0.2, 0.2, 0.6]], atol=0.01
    )
    np.testing.assert_allclose(
        fit_topics(documents_df.repartition(3), 6, 2, 6, seed=1), model, rtol=1e-9
    )
