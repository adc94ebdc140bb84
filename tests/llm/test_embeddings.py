"""Test that lattice LSH matches brute-force search, counting each pair once and none below the similarity threshold."""

import numpy as np
import pytest

from quotemill.llm import e8, embeddings, queries
from quotemill.session import create_small_dataframe
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, load, collect_tuples


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "vec_id long, embedding array<double>"
        )
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """For each input unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def reference_duplicate_groups(vectors: np.ndarray, ids: list[int]) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    rows = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        find_connected_components(adjacency, ids),
        strict=True,
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in rows
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    decoded = e8.nearest_points(points)
    assert len(np.unique(e8.root_vectors(), axis=0)) == 240
    assert not (decoded.sum(axis=1) % 2).any() and not np.ptp(decoded % 1, axis=1).any()
    # A point is in a Voronoi cell if and only if it is on the inner side of all 240 facets.
    assert ((points - decoded) @ e8.root_vectors().T <= 1).all()


def test_probes_visit_distinct_neighbours_nearest_first():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(600, 64)))
    tables = e8.LatticeTables(dimensions=64, tables=1, blocks=1, scale=0.5, seed=0)
    cells = tables.cells(vectors, table=0, probes=240)
    assert all(len(set(probed_cells)) == 241 for probed_cells in cells.tolist())
    assert (tables.cells(vectors, table=0, probes=4) == cells[:, :5]).all()
    perturbed_cells = tables.cells(
        random_vectors_at_cosine(vectors, 0.99, np.random.default_rng(1)),
        table=0,
        probes=0,
    )
    hits = (cells == perturbed_cells).sum(axis=0)
    assert hits[1] > hits[4] and hits[1:5].sum() > hits[5:].sum()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    table = load(sample_dir, "embeddings").to_pydict()
    expected = reference_duplicate_groups(np.array(table["embedding"]), table["vec_id"])
    assert_same_rows(
        collect_tuples(queries.embedding_near_duplicates(spark, sample_dir)), expected
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(base_vectors[:1000], 0.950001, rng),
            random_vectors_at_cosine(base_vectors[1000:], 0.949999, rng),
        ]
    )
    result = embeddings.find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    link_counts = np.array(sorted(collect_tuples(result.select("vec_id", "n_links"))))[
        :, 1
    ]
    assert link_counts[:1000].mean() > 0.97 and link_counts.max() == 1
    assert not link_counts[1000:2000].any()


@pytest.mark.usefixtures("as_if_large")
def test_handles_dense_clusters_duplicates_and_chains_across_tile_sizes(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(40, 64)))
    cluster = random_vectors_at_cosine(np.repeat(centres[:1], 150, axis=0), 0.995, rng)
    chain = [centres[1:2]]
    for _ in range(60):
        chain.append(random_vectors_at_cosine(chain[-1], 0.97, rng))
    vectors = np.vstack(
        [
            centres,
            cluster,
            cluster[:20],
            3 * cluster[:5],
            *chain,
            np.repeat(centres[2:3], 200, axis=0),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = create_embeddings_df(spark, zip(ids, vectors.tolist(), strict=True))
    for tile_size in (16, 512):
        result = embeddings.find_near_duplicates(
            df, embeddings.LatticeSearchConfig(tables=32, tile_size=tile_size)
        )
        assert_same_rows(
            collect_tuples(result), reference_duplicate_groups(vectors, ids)
        )


def test_near_duplicate_clusters_preserve_per_vector_links(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 64)))
    # The second cluster and the outliers lie at the similarity threshold, so they match only part of the first cluster.
    centres = np.repeat(
        np.vstack(
            [
                centre,
                random_vectors_at_cosine(centre, 0.951, rng),
                random_vectors_at_cosine(centre, 0.999, rng),
            ]
        ),
        100,
        axis=0,
    )
    vectors = np.vstack(
        [
            random_vectors_at_cosine(centres, 0.9995, rng),
            random_vectors_at_cosine(centres[:30], 0.9505, rng),
        ]
    )
    vectors = np.vstack([vectors, vectors[::7]])
    search_config = embeddings.LatticeSearchConfig(tables=64, tile_size=16)
    result = embeddings.find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), search_config
    )
    assert_same_rows(
        collect_tuples(result),
        reference_duplicate_groups(vectors, list(range(len(vectors)))),
    )


def test_scales_to_dense_cluster_with_a_billion_pairs(spark):
    near_duplicate_expr = (
        "transform(sequence(1, 16), i -> i + xxhash64(id, i) / 1e20) AS embedding"
    )
    result = embeddings.find_near_duplicates(
        spark.range(50_000).selectExpr("id AS vec_id", near_duplicate_expr)
    )
    assert collect_tuples(result.groupBy("n_links", "component_id").count()) == [
        (49_999, 0, 50_000)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (None, [2.0, 0.0]),
    ]
    rows += [
        (4, [-1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    expected = (
        [(1, 4, 1, True)] * 2
        + [(vec_id, 4, 1, False) for vec_id in (2, 3, None)]
        + [(None, 0, None, False)]
    )
    expected += [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 22))]
    assert_same_rows(
        collect_tuples(
            embeddings.find_near_duplicates(create_embeddings_df(spark, rows))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicates(create_embeddings_df(spark, [])).collect() == []
    )
