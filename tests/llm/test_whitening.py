import math
from functools import reduce

import numpy as np
import pytest

from starsieve.llm import queries, whitening
from starsieve.llm.spectra import Spectrum, rank_one_update
from starsieve.llm.whitening import (
    Whitening,
    fit_whitening,
    compute_spectrum,
    whiten_embeddings,
)
from starsieve.sources.releases import publish
from tests.llm.support import (
    write_data_dir,
    make_embeddings,
    get_executed_plan,
    read_columns,
    collect_tuples,
)

SPECTRA = {
    "spread": np.linspace(1, 9, 40),
    "zero": np.zeros(40),
    "repeated": np.repeat([0.0, 1, 2, 5], 10),
    "crowded": 1 + np.arange(40) * 1e-14,
    "graded": np.logspace(-20, 0, 40),
    "huge": np.linspace(1, 9, 40) * 1e70,
}


@pytest.mark.parametrize("name", SPECTRA)
def test_rank_one_update_returns_eigendecomposition_of_updated_matrix(name):
    rng = np.random.default_rng(0)
    eigvals = SPECTRA[name]
    eigvecs = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for scale in (0, 1e-9, 1e-3, 1, 1e6):
        for weights in (1, rng.random(40) < 0.3, 10.0 ** rng.integers(-18, 1, 40)):
            row = (
                eigvecs
                @ (rng.normal(size=40) * weights)
                * scale
                * math.sqrt(eigvals[-1] or 1)
            )
            expected = eigvecs * eigvals @ eigvecs.T + np.outer(row, row)
            new_eigvals, new_eigvecs = rank_one_update(eigvals, eigvecs, row)
            assert (np.diff(new_eigvals) >= 0).all()
            np.testing.assert_allclose(
                new_eigvecs.T @ new_eigvecs, np.eye(40), rtol=0, atol=1e-14
            )
            error = np.abs(new_eigvecs * new_eigvals @ new_eigvecs.T - expected).max()
            assert error <= 2e-14 * new_eigvals[-1]


@pytest.mark.parametrize("n_blocks", [1, 7, 60])
def test_merged_spectrum_matches_full_dataset_for_any_block_size(n_blocks):
    rows = np.random.default_rng(1).normal(5, [1, 2, 3, 0, 0, 9], (120, 6))
    halves = (np.array_split(half, n_blocks) for half in np.split(rows, 2))
    merged = Spectrum.merged(
        *(reduce(Spectrum.with_rows, h, Spectrum.empty(6)) for h in halves)
    )
    np.testing.assert_allclose(merged.mean, rows.mean(0))
    covariance = merged.vectors * merged.values @ merged.vectors.T / merged.n
    np.testing.assert_allclose(covariance, np.cov(rows.T, bias=True), atol=1e-12)


def test_tree_merge_is_accurate_before_refinement(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 3)
    monkeypatch.setattr(whitening, "VALUES_PER_BLOCK", 50)
    rows = np.random.default_rng(2).integers(-50, 50, (300, 12)) * np.arange(12.0)
    df = make_embeddings(spark, enumerate(rows.tolist()), partitions=11)
    spectrum = compute_spectrum(df.selectExpr("embedding AS vector"), rows[0])
    expected = np.linalg.eigvalsh(np.cov(rows.T, bias=True))
    np.testing.assert_allclose(spectrum.values / spectrum.n, expected, atol=1e-8)


def test_supplied_and_edge_case_rows_match_numpy_eigendecomposition(
    spark, data_folders, tmp_path
):
    valid_rows = read_columns(
        data_folders["sf0.1"], "embeddings", "vec_id", "embedding"
    )
    valid_rows += [valid_rows[0]] * 700 + [(None, valid_rows[1][1]), (-1, [0.0] * 64)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        *([x] + [0.5] * 63 for x in (None, math.nan, math.inf, -1e30)),
    ]
    df = make_embeddings(
        spark, valid_rows + [(-2, vector) for vector in invalid_vectors]
    )
    result = queries.whitened_embeddings(spark, write_data_dir(tmp_path, embeddings=df))
    assert get_executed_plan(result).count("ArrowEvalPython") == 1

    points = np.floor(64 * np.array([vector for _, vector in valid_rows])).astype(int)
    unique_points = np.unique(points, axis=0)
    covariance = np.cov(unique_points.T, bias=True)
    variances, eigvecs = (array[..., :-17:-1] for array in np.linalg.eigh(covariance))
    eigvecs *= np.sign(eigvecs[np.abs(eigvecs).argmax(0), range(16)])
    whitened = (points - unique_points.mean(0)) @ eigvecs / np.sqrt(variances)
    deviations = ((len(unique_points) * points - unique_points.sum(0)) ** 2).sum(1)

    rows = collect_tuples(result)
    index_by_id = {vec_id: i for i, (vec_id, _) in enumerate(valid_rows)}
    ids, components, n, deviation, value, explained, error = zip(*rows)
    row_idx = [index_by_id[vec_id] for vec_id in ids]
    component_idx = np.array(components) - 1
    assert len(rows) == 16 * len(valid_rows) and len(
        {row[:2] for row in rows}
    ) == 16 * len(index_by_id)
    assert (
        set(n) == {len(unique_points)}
        and list(deviation) == deviations[row_idx].tolist()
    )
    np.testing.assert_allclose(
        value, whitened[row_idx, component_idx], rtol=0, atol=1e-11
    )
    np.testing.assert_allclose(
        explained, variances[component_idx] / covariance.trace(), rtol=1e-13
    )
    assert len(set(error)) == 1 and error[0] < 1e-13


def test_reloaded_model_handles_tied_and_zero_variances(spark, tmp_path):
    square = [[1.0, 0, 7], [-1.0, 0, 7], [0.0, 1, 7], [0.0, -1, 7]]
    df = make_embeddings(spark, enumerate([*square, None]))
    with publish(spark, str(tmp_path)) as release:
        fit_whitening(df).save(release)
    model = Whitening.load(release)
    assert model.explained == pytest.approx([0.5, 0.5])
    result = whiten_embeddings(df, model)
    *coordinates, null_output = (
        row.whitened for row in result.orderBy("vec_id").collect()
    )
    assert result.columns == df.columns and null_output is None
    np.testing.assert_allclose(
        np.cov(coordinates, rowvar=False, bias=True), np.eye(2), atol=1e-14
    )
    doubled_df = df.selectExpr("transform(embedding, c -> 2 * c) AS embedding")
    assert model.identity_error(doubled_df) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    data_dir = write_data_dir(tmp_path, embeddings=make_embeddings(spark, rows))
    result = queries.whitened_embeddings(spark, data_dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert (
        collect_tuples(result) == []
        and [dtype for _, dtype in result.dtypes] == expected_dtypes
    )
