"""Test the models against brute-force NumPy implementations and check their accuracy on holdout stays."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from stayframe.models import neighbours
from stayframe.models.linear import OutcomeModel, fit_outcome_model
from stayframe.models.regression_fill import predict_cells
from stayframe.models.structure import assign_clusters
from stayframe.plans import modelling, outcomes
from stayframe.plans.sepsis import HOLDOUT_START
from stayframe.workspace import create_small_table
from tests.deliveries import generate_edge_case_tables, write_delivery
from tests.support import assert_same_rows, session_settings


@pytest.fixture(params=["awkward_study", "large_study"])
def study(request):
    return request.getfixturevalue(request.param)


def is_large(study) -> bool:
    return study.feature_table.completeness.rows >= 1000


def scaled_features(study) -> pd.DataFrame:
    features = (
        study.dataset.toPandas()
        .set_index(["stay_id", "subject_id"])
        .sort_index()[study.kept_features]
    )
    features = features.loc[:, features.std(ddof=0) >= 1e-6]
    return (features - features.mean()) / features.std(ddof=0)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def check_neighbours_and_get_recall(neighbours_df, ids, owners, points, k=5) -> float:
    """Assert that neighbours are distinct with exact ranks and distances, and return recall against exact k-NN."""
    distances = np.where(
        owners[:, None] == owners, np.inf, pairwise_distances(points, points)
    )
    index_by_id = {row_id: index for index, row_id in enumerate(ids)}
    matches_by_index = {index: [] for index in index_by_id.values()}
    for row_id, rank, neighbour_id, distance in sorted(neighbours_df.collect()):
        matches_by_index[index_by_id[row_id]].append(
            (rank, index_by_id[neighbour_id], distance)
        )
    hits = []
    for index, matches in matches_by_index.items():
        nearest = np.sort(distances[index][np.isfinite(distances[index])])[:k]
        ranks, neighbour_indices, reported = zip(*matches, strict=True)
        assert ranks == tuple(range(1, len(nearest) + 1)) and len(
            set(neighbour_indices)
        ) == len(neighbour_indices)
        assert (
            list(reported)
            == sorted(reported)
            == pytest.approx(distances[index, neighbour_indices], abs=1e-7)
        )
        hits += [distance <= nearest[-1] + 1e-7 for distance in reported]
    return np.mean(hits)


def make_vector_table(spark, owners, points):
    rows = zip(range(len(points)), owners.tolist(), points.tolist(), strict=True)
    return create_small_table(
        spark, rows, "id bigint, owner bigint, vector array<double>"
    )


def test_similar_stays(spark, study):
    features = scaled_features(study)
    ids, owners = (
        features.index.get_level_values(level).to_numpy() for level in (0, 1)
    )
    assert (
        check_neighbours_and_get_recall(
            modelling.similar_stays(spark, study), ids, owners, features.to_numpy()
        )
        >= 0.9
    )


def test_neighbour_recall_with_duplicate_vectors_and_skewed_owner(spark):
    points = np.random.default_rng(1).normal(size=(3000, 6))
    owners = np.arange(3000)
    points[:1000] = 0
    points[1000:2000] += 50
    owners[900:2000] = -1
    small_block_config = neighbours.SearchConfig(block_rows=150)
    result = neighbours.nearest_neighbours(
        make_vector_table(spark, owners, points), 3000, 5, small_block_config
    )
    assert (
        check_neighbours_and_get_recall(result, np.arange(3000), owners, points) >= 0.9
    )


def test_vector_replication_is_bounded_with_many_tiles(spark):
    points = np.random.default_rng(2).normal(size=(3000, 3))
    vectors = make_vector_table(spark, np.arange(3000), points)
    with patch.object(neighbours, "_dealt", wraps=neighbours._dealt) as partition_spy:
        result = neighbours.nearest_neighbours(
            vectors, 3000, 5, neighbours.SearchConfig(tile_rows=1000)
        )
    tiled_dfs = [
        call.args[0]
        for call in partition_spy.call_args_list
        if {"tile", "vector"} <= set(call.args[0].columns)
    ]
    tile_sizes = [count for _, count in tiled_dfs[-1].groupBy("tile").count().collect()]
    assert (
        len(tile_sizes) > 12 and max(tile_sizes) <= 1000 and sum(tile_sizes) <= 5 * 3000
    )
    assert_same_rows(result, neighbours.nearest_neighbours(vectors, 3000, 5))


def test_tile_size_is_bounded_for_disjoint_neighbourhoods(spark):
    step = neighbours._NUM_REGIONS**2 // 1000
    neighbourhoods = spark.range(1000).selectExpr(
        f"id * {step} AS spot", "sequence(10 * id, 10 * id + 9) AS members"
    )
    tiles = (
        neighbours._assign_tiles(neighbourhoods, 10_000, 10_000, 200)
        .groupBy("tile")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in tiles) == 1000
        and max(10 * count for _, count in tiles) <= 200
    )


def test_fewer_neighbours_than_requested(spark):
    points = np.array([[0.0], [1.0], [3.0]])
    owners = np.array([1, 1, 2])
    result = neighbours.nearest_neighbours(
        make_vector_table(spark, owners, points), 3, 5
    )
    assert_same_rows(
        result, [(0, 1, 2, 3.0), (1, 1, 2, 2.0), (2, 1, 1, 2.0), (2, 2, 0, 3.0)]
    )


def test_phenotypes(spark, study, tmp_path):
    points = scaled_features(study).to_numpy()
    result = (
        modelling.sepsis_phenotypes(spark, study, output=str(tmp_path / "p"))
        .toPandas()
        .sort_values("stay_id")
    )
    labels = result.phenotype.to_numpy() - 1
    distances = pairwise_distances(
        points,
        np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)]),
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-7
    )
    assert np.mean(result.distance.to_numpy() <= distances.min(axis=1) + 1e-7) >= 0.99
    sort_keys = [
        (-len(stay_ids), stay_ids.min())
        for _, stay_ids in result.groupby("phenotype").stay_id
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 4
    assert (result.distance**2).sum() <= 0.9 * (points**2).sum()

    rates_by_cluster = (
        study.dataset.toPandas().merge(result).groupby("phenotype").heart_rate
    )
    stored = (
        spark.read.parquet(str(tmp_path / "p"))
        .where("feature_name = 'heart_rate'")
        .drop("feature_name")
    )
    assert_same_rows(
        stored,
        [
            (int(cluster), len(rates), rates.mean())
            for cluster, rates in rates_by_cluster
        ],
    )


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_vectors(spark, different):
    points = np.array(
        [[0.0]] * 500 + [[1000.0**power] for power in range(different - 1)]
    )
    clustered = assign_clusters(
        make_vector_table(spark, np.arange(len(points)), points), "id", len(points), 4
    )
    assert clustered.select("cluster").distinct().count() == min(different, 4)


def test_principal_components(spark, study, tmp_path):
    features = scaled_features(study)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(features.to_numpy().T, bias=True))
    result = modelling.feature_components(
        spark, study, output=str(tmp_path / "c")
    ).toPandas()
    stored = (
        spark.read.parquet(str(tmp_path / "c"))
        .toPandas()
        .set_index(["component_no", "feature_name"])
    )
    assert set(result.component_no) == {1, 2, 3}
    for component_no, rows in result.sort_values("stay_id").groupby("component_no"):
        weights = eigenvectors[:, -component_no] * np.sign(
            max(eigenvectors[:, -component_no], key=abs)
        )
        assert rows.score.to_numpy() == pytest.approx(
            features.to_numpy() @ weights, abs=1e-6
        )
        assert rows.variance_share.to_numpy() == pytest.approx(
            eigenvalues[-component_no] / len(eigenvalues)
        )
        assert stored.weight[component_no][
            features.columns
        ].to_numpy() == pytest.approx(weights, abs=1e-6)


def test_model_imputation_outperforms_median(spark, study):
    cells = modelling.model_imputation(spark, study).toPandas()
    observed = cells.pivot(index="stay_id", columns="feature_name", values="observed")[
        study.kept_features
    ]
    matrix = (
        study.feature_table.frame.toPandas()
        .set_index("stay_id")
        .sort_index()[study.kept_features]
    )
    np.testing.assert_array_equal(observed, matrix)
    assert cells.value.equals(cells.observed.fillna(cells.predicted))

    error_ratios = []
    for _, feature in cells.groupby("feature_name"):
        assert feature.predicted.between(
            feature.observed.min(), feature.observed.max()
        ).all()
        errors = [
            (feature.observed - estimate).abs().mean()
            for estimate in (feature.predicted, feature.observed.median())
        ]
        error_ratios.append(errors[0] / errors[1])
    assert np.mean(error_ratios) <= 0.9 or not is_large(study)


def test_masked_values_are_imputed_without_target_leakage(spark):
    a, noise = np.random.default_rng(2).uniform(size=(2, 1000))
    rows = [(i, a[i], None if i % 5 == 0 else 10 * a[i], noise[i]) for i in range(1000)]
    df = create_small_table(spark, rows, "id bigint, a double, b double, noise double")
    cells = predict_cells(df, "id", ["a", "b", "noise"], 1000).toPandas()
    predicted = cells.pivot(index="id", columns="feature_name", values="predicted")
    assert np.abs(predicted.b - 10 * a)[::5].mean() < 0.1
    assert abs(np.corrcoef(predicted.noise, noise)[0, 1]) < 0.15


@pytest.mark.parametrize(
    "job",
    [modelling.similar_stays, modelling.sepsis_phenotypes, modelling.model_imputation],
)
def test_results_do_not_depend_on_partitioning(spark, awkward_study, job):
    expected = job(spark, awkward_study).collect()
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        assert_same_rows(job(spark, awkward_study.extracts.root), expected)


def test_mortality_model(spark, study, tmp_path):
    result = modelling.mortality_model(spark, study, output=str(tmp_path))
    stays = result.toPandas()
    train = stays[stays.fitted]
    holdout = stays[~stays.fitted]
    assert stays.risk.between(0, 1).all() and train.died.notna().all()
    assert train.risk.mean() == pytest.approx(train.died.mean(), abs=0.01)

    margins = (
        holdout.risk[holdout.died == 1].to_numpy()[:, None]
        - holdout.risk[holdout.died == 0].to_numpy()
    )
    auc = np.mean(np.sign(margins) / 2 + 0.5)
    assert auc >= 0.65 or not is_large(study)
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc
    )

    reloaded = OutcomeModel.load(spark, str(tmp_path / "model")).predict(
        study.feature_table.frame, "risk"
    )
    assert_same_rows(
        reloaded.select("stay_id", "risk"), result.select("stay_id", "risk")
    )


def test_stay_length_model(spark, study, tmp_path):
    stays = modelling.stay_length_model(spark, study, output=str(tmp_path)).toPandas()
    train = stays[stays.fitted]
    holdout = stays[~stays.fitted]
    assert stays.predicted_days.between(
        train.actual_days.min(), train.actual_days.max()
    ).all()
    assert holdout.predicted_days.rank().corr(
        holdout.actual_days.rank()
    ) >= 0.2 or not is_large(study)
    mae = spark.read.parquet(str(tmp_path / "quality")).first().mean_abs_error
    assert mae == pytest.approx(
        (holdout.predicted_days - holdout.actual_days).abs().mean()
    )


def test_holdout_labels_do_not_affect_predictions(spark, awkward_study, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for stay in tables["icustays"]:
        if (stay["intime"] or HOLDOUT_START) >= HOLDOUT_START and (
            stay["los"] or 0
        ) > 1:
            stay["los"] = 99.0
    before = modelling.stay_length_model(spark, awkward_study)
    after = modelling.stay_length_model(spark, write_delivery(tmp_path, tables))
    assert after.where("actual_days = 99").count() > 0
    assert_same_rows(after.drop("actual_days"), before.drop("actual_days"))


@pytest.mark.parametrize(
    ("rows", "risk"),
    [
        ([], None),
        ([(1.0, "a", 0)], 0.0),
        ([(1.0, "a", 1)] * 2, 1.0),
        ([(None, None, 0)] * 3 + [(None, None, 1)], 0.25),
    ],
)
def test_model_predicts_base_rate_for_degenerate_training_data(spark, rows, risk):
    schema = "x double, unit string, died int"
    model = fit_outcome_model(
        create_small_table(spark, rows, schema), ["x", "unit"], "died", "logit", 0.7
    )
    assert_same_rows(
        model.predict(
            create_small_table(spark, [(None, "new", None)], schema), "risk"
        ).select("risk"),
        [(risk,)],
    )


def test_hazard_ratios_maximise_the_penalised_likelihood(spark, study):
    result = (
        outcomes.survival_hazard_ratios(spark, study)
        .toPandas()
        .set_index("column_name")
    )
    cohort = (
        study.cohort.toPandas()
        .dropna(subset="intime")
        .sort_values(["intime", "stay_id"])
    )
    first_stays = cohort.drop_duplicates("subject_id").set_index("stay_id")
    death_dates = pd.to_datetime(
        first_stays.dod.where(first_stays.dod.str.len() == 10),
        format="%Y-%m-%d",
        errors="coerce",
    )
    days = (death_dates - first_stays.intime.dt.normalize()).dt.days.fillna(np.inf)
    days = days[days >= 0]
    covariates = (
        study.dataset.toPandas()
        .set_index("stay_id")
        .loc[days.index, ["anchor_age", *study.kept_features]]
    )
    assert set(result.index) == set(covariates.columns[covariates.std(ddof=0) >= 1e-6])
    points = ((covariates - covariates.mean()) / covariates.std(ddof=0))[
        result.index
    ].to_numpy()

    beta = result.coefficient.to_numpy()
    gradient, information = -beta, np.eye(len(beta))
    for point, day in zip(points[days <= 90], days[days <= 90], strict=True):
        at_risk = points[days >= day]
        weights = np.exp(at_risk @ beta)
        gradient = gradient + point - np.average(at_risk, axis=0, weights=weights)
        information += np.cov(at_risk.T, aweights=weights, ddof=0)
    assert gradient == pytest.approx(0, abs=1e-5)
    assert result.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), abs=1e-5
    )
    assert {*zip(result.patient_count, result.death_count, strict=True)} == {
        (len(days), (days <= 90).sum())
    }
