import math

import numpy as np
import pytest

from foreglass.llm import queries, queries_sql
from foreglass.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from foreglass.llm.tables import read_corpus
from foreglass.runtime import create_local_df
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, rows


@pytest.mark.parametrize("n_dimensions", [1, 64, 2000])
def test_distance_bounds_hold_across_magnitudes(n_dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, n_dimensions)) * 10.0 ** rng.integers(
        -30, 30, (50, 1)
    )
    vectors = np.concatenate([vectors, vectors * (1 + 1e-9)])
    lower, upper = distance_bounds(quantise(vectors), quantise(vectors))
    exact = np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])
    assert (lower <= exact).all() and (exact <= upper).all()


def test_distance_bounds_prune_nearly_all_pairs():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    lower, upper = distance_bounds(quantise(vectors[:20]), quantise(vectors))
    assert (lower <= np.sort(upper)[:, 10, None]).mean() < 0.01


def test_tiled_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    valid_vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(1, 4, (90, 3)).astype(float).tolist()
        )
    )
    valid_vectors |= {100: [1.0, 2.0], -110: [1.0, 5.0], 120: [7.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    input_rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
        *((200 + 10 * i, v) for i, v in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, input_rows, "vec_id long, embedding array<float>")
    )

    expected = []
    for query_id, query in valid_vectors.items():
        candidates = sorted(
            (math.dist(query, v), i)
            for i, v in valid_vectors.items()
            if i != query_id and len(v) == len(query)
        )
        expected += [
            (query_id, rank, i, d)
            for rank, (d, i) in enumerate(candidates[:5], 1)
            if query_id % 10 == 0
        ]
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=5,
        query_block=6,
        candidate_block=20,
    )
    assert_same_rows(rows(result), expected)


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(
        queries_sql.NEAREST_EMBEDDINGS,
        embeddings=read_corpus(spark, sample_dir, "embeddings"),
    )
    assert_same_table(queries.nearest_embeddings(spark, sample_dir).toArrow(), expected)
