"""Test product quantization against a brute-force k-means reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from duecast.llm import queries
from duecast.llm.anchors import NO_CHILD, BallTree
from duecast.llm.vector_codes import QuantizationSettings, compress_vectors
from duecast.sources.schemas import create_small_dataframe
from tests.llm.corpora import assert_rows_equal, sha256

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
SMALL_SETTINGS = QuantizationSettings(
    parts=2, entries=12, rounds=3, scale=4, block_components=300, leaf_points=4
)


def plain_nearest(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.square(points[:, None] - entries).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_reference_codes(
    vectors: list, settings: QuantizationSettings
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the codes, quantization errors and codebooks for vectors sorted by ID."""
    subspaces = np.split(
        np.floor(np.array(vectors, float) * settings.scale).astype(int),
        settings.parts,
        axis=1,
    )
    codebooks = np.array([subvectors[: settings.entries] for subvectors in subspaces])
    for subvectors, centroids in zip(subspaces, codebooks):
        for _ in range(settings.rounds):
            assignments, _ = plain_nearest(subvectors, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
    assignments, errors = zip(*map(plain_nearest, subspaces, codebooks))
    return (
        [bytes(code) for code in np.transpose(assignments).tolist()],
        sum(errors).tolist(),
        codebooks,
    )


def make_clustered_vectors(num_rows: int, width: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(num_rows)
    points = rng.integers(-900, 900, (9, width))[rng.integers(0, 9, num_rows)]
    return points + rng.integers(-spread, spread + 1, (num_rows, width))


@pytest.mark.parametrize(
    "points",
    [
        make_clustered_vectors(3_000, 6, 20),
        np.random.default_rng(1).integers(-2, 3, (900, 2)),
        np.full((500, 3), -128),
        make_clustered_vectors(300, 2, 1) + (1 << 29),
        np.array([[7]]),
    ],
    ids=["clusters", "many ties", "one vector", "beyond doubles", "one point"],
)
def test_ball_tree_finds_exact_nearest_centroids(points):
    tree = BallTree.from_bytes(BallTree.build(points, leaf_points=8).to_bytes())
    centroids = points[:40]
    assignments, errors = plain_nearest(points, centroids)
    np.testing.assert_array_equal(tree.nearest(centroids), [assignments, errors])
    counts, sums = tree.totals(centroids)
    np.testing.assert_array_equal(
        counts, np.bincount(assignments, minlength=len(centroids))
    )
    np.testing.assert_array_equal(
        sums,
        [
            points[assignments == cluster].sum(axis=0)
            for cluster in range(len(centroids))
        ],
    )


def test_ball_tree_bounds_points_and_assigns_clusters_at_internal_nodes():
    points = make_clustered_vectors(3_000, 6, 20)
    tree = BallTree.build(points, leaf_points=8)
    for start, count, total, radius in zip(
        tree.starts, tree.counts, tree.sums, tree.radii
    ):
        node_points = points[tree.order[start : start + count]]
        assert (node_points.sum(axis=0) == total).all()
        assert np.linalg.norm(
            node_points - total / count, axis=1
        ).max() == pytest.approx(radius)
    resolved = list(tree.settle(np.unique(make_clustered_vectors(3_000, 6, 0), axis=0)))
    assert len(resolved) < 20 and all(
        len(candidates) == 1 and tree.first_child[node] != NO_CHILD
        for node, candidates in resolved
    )


def test_codes_match_reference_k_means_on_edge_cases(small_batches):
    vectors = (make_clustered_vectors(400, 4, 60) / 70).tolist()
    vectors[1:260:2] = [vectors[0]] * 130
    valid_rows = [(-5, [0.0, 0.0, -0.1, 1.0], 1), (-5, [0.5, 0.0, -0.1, 1.0], None)]
    valid_rows += [
        *[(vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors)],
        *[(None, vectors[2], 0)] * 2,
    ]
    invalid_rows = [
        (-9, vector, 0)
        for vector in (
            None,
            [1.0, None, 0.0, 0.0],
            [math.nan] * 4,
            [0.0, 0.0, 0.0, -math.inf],
        )
    ]
    wrong_dim_rows = [(-8, [], 0), (-7, [1.0, 2.0], 0)]
    df = create_small_dataframe(
        small_batches,
        [*invalid_rows, *wrong_dim_rows, *reversed(valid_rows)],
        VECTOR_SCHEMA,
    ).repartition(3)
    df = df.withColumns(dict.fromkeys(["row", "code", "error", "width"], lit("other")))

    result = compress_vectors(df, SMALL_SETTINGS, keep=["label"])
    codes, errors, codebooks = compute_reference_codes(
        [vector for _, vector, _ in valid_rows], SMALL_SETTINGS
    )
    np.testing.assert_array_equal(result.codebooks, codebooks)
    expected = [
        (vec_id, label, code, error)
        for (vec_id, _, label), code, error in zip(valid_rows, codes, errors)
    ]
    assert_rows_equal(
        result.codes, [*expected, (-8, 0, None, None), (-7, 0, None, None)]
    )

    decoded = dict(result.codes.select("vec_id", result.decode(col("code"))).collect())
    assert decoded[-8] is None
    assert (
        np.square(np.floor(np.array(vectors[6]) * 4) - np.array(decoded[6]) * 4).sum()
        == errors[8]
    )


def test_report_matches_reference_k_means(spark, data_root, tmp_path):
    rows = (
        pq.read_table(data_root / "sf0.01" / "embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    rows = [(row["vec_id"], row["embedding"], row["label"] or None) for row in rows]
    create_small_dataframe(
        spark, rows, VECTOR_SCHEMA.replace("double", "float")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, codebooks = compute_reference_codes(
        [vector for _, vector, _ in rows], queries.VECTOR_CODES
    )
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebooks.ravel())))
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_rows_equal(queries.vector_codes(spark, str(tmp_path)), expected)


def test_empty_input_returns_empty_report(spark, tmp_path):
    create_small_dataframe(spark, [], VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = queries.vector_codes(spark, str(tmp_path))
    assert (
        report_df.columns
        == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        and report_df.isEmpty()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, 0)], [(1, [0.5, 1.0], 0)]],
    ids=["empty", "all dropped", "one row"],
)
def test_codebook_size_is_capped_at_vector_count(spark, rows):
    result = compress_vectors(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA), SMALL_SETTINGS
    )
    valid_rows = [row for row in rows if row[1]]
    assert result.codebooks.shape[1] == len(valid_rows)
    assert_rows_equal(result.codes, [(1, b"\0\0", 0)] * len(valid_rows))


@pytest.mark.parametrize(
    ("vector", "complaint"),
    [([1.0] * 3, "equal parts"), ([1e300, 0.0], "smaller scale")],
)
def test_rejects_indivisible_dimensions_and_out_of_range_values(
    spark, vector, complaint
):
    with pytest.raises(ValueError, match=complaint):
        compress_vectors(
            create_small_dataframe(spark, [(1, vector, 0)], VECTOR_SCHEMA),
            replace(SMALL_SETTINGS, rounds=0),
        )
