"""Modelling jobs: nearest neighbours, phenotype clustering, PCA, regression imputation and outcome models.

Jobs that save fitted artifacts write them under `output`, which must not already exist.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.parsing import finite_or_null
from stayframe.functions.temporal import is_before
from stayframe.models.linear import Link, OutcomeModel, fit_outcome_model
from stayframe.models.neighbours import SearchConfig, nearest_neighbours
from stayframe.models.regression_fill import predict_cells
from stayframe.models.scaling import FeatureScaler, fit_scaler
from stayframe.models.structure import (
    cluster_rows,
    component_scores,
    fit_principal_components,
)
from stayframe.operators.reshape import unpivot_numeric
from stayframe.operators.statistics import compute_auc
from stayframe.plans.sepsis import HOLDOUT_START
from stayframe.plans.study import StudyInput, Study, open_study
from stayframe.session import run_concurrently
from stayframe.workspace import (
    materialize,
    resolve_output_folder,
    create_small_table,
    store,
)

logger = logging.getLogger(__name__)

# Static columns known at ICU admission. The others describe or derive from the outcome and would leak it.
BASELINE_COLUMNS = ("anchor_age", "gender", "admission_type", "first_careunit")


def _build_stay_vectors(study: Study) -> tuple[DataFrame, FeatureScaler]:
    """Materialize each stay's ids and `vector` of imputed, cohort-standardised features. Also return the scaler."""
    imputed = study.imputed
    scaler = fit_scaler(imputed, study.kept_features)
    return (
        materialize(
            imputed.select("stay_id", "subject_id", scaler.vector().alias("vector"))
        ),
        scaler,
    )


def similar_stays(
    spark: SparkSession,
    data: StudyInput,
    *,
    neighbours: int = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each cohort stay's nearest neighbours by first-day features, excluding stays of the same patient."""
    study = open_study(spark, data)
    vectors = _build_stay_vectors(study)[0].toDF("id", "owner", "vector")
    neighbour_pairs = nearest_neighbours(
        vectors, study.stored_cohort.count, neighbours, search
    )
    return neighbour_pairs.toDF(
        "stay_id", "neighbour_rank", "neighbour_stay_id", "distance"
    )


def sepsis_phenotypes(
    spark: SparkSession, data: StudyInput, *, groups: int = 4, output: str | None = None
) -> DataFrame:
    """Cluster stays by first-day features, largest cluster first, and write each cluster's size and feature means."""
    study = open_study(spark, data)
    vectors, _ = _build_stay_vectors(study)
    assignments = materialize(
        cluster_rows(vectors, "stay_id", study.stored_cohort.count, groups)
    )
    assignments = assignments.withColumnRenamed("cluster", "phenotype")
    clustered_stays = study.imputed.join(
        assignments.selectExpr("stay_id", "phenotype AS _phenotype"), "stay_id"
    )
    profiles = (
        unpivot_numeric(
            clustered_stays, ["_phenotype"], study.kept_features, "feature_name"
        )
        .groupBy(*aliased_exprs(phenotype="_phenotype"), "feature_name")
        .agg(*aliased_exprs(stay_count="count(*)", mean_value="avg(value)"))
    )
    store(profiles, resolve_output_folder(spark, output, "phenotypes"))
    return assignments


def feature_components(
    spark: SparkSession, data: StudyInput, *, count: int = 3, output: str | None = None
) -> DataFrame:
    """Return each stay's principal component scores, and write the scaling parameters and component weights."""
    vectors, scaler = _build_stay_vectors(open_study(spark, data))
    components = fit_principal_components(vectors, len(scaler.axes), count)
    weight_rows = [
        (component.number, *axis, weight)
        for component in components
        for axis, weight in zip(scaler.axes, component.weights, strict=True)
    ]
    weight_schema = "component_no int, feature_name string, mean double, deviation double, weight double"
    store(
        create_small_table(spark, weight_rows, weight_schema).coalesce(1),
        resolve_output_folder(spark, output, "components"),
    )
    return component_scores(vectors, "stay_id", components)


def model_imputation(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Impute the retained features by regression on each stay's other features, instead of with the cohort median."""
    study = open_study(spark, data)
    table = study.feature_table
    cells = predict_cells(
        table.frame, "stay_id", study.kept_features, table.completeness.rows
    )
    return cells.withColumn("value", F.coalesce("observed", "predicted"))


def _fit_model(
    study: Study, stays: DataFrame, outcome: str, link: Link
) -> OutcomeModel:
    predictors = [
        name for name in BASELINE_COLUMNS if name in study.static_columns
    ] + study.feature_table.feature_names
    return fit_outcome_model(
        stays.filter("_fitted"),
        predictors,
        outcome,
        link,
        study.settings.missing_threshold,
    )


def _save_model(model: OutcomeModel, metrics: DataFrame, folder: str) -> None:
    spark = metrics.sparkSession
    _, metrics_row = run_concurrently(
        spark,
        lambda: model.save(spark, f"{folder}/model"),
        lambda: store(metrics, f"{folder}/quality").first(),
    )
    logger.info(
        "Stored a model in %s; on held-out stays: %s",
        folder,
        metrics_row.asDict() if metrics_row else "none",
    )


def mortality_model(
    spark: SparkSession,
    data: StudyInput,
    *,
    holdout_start: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Predict each stay's in-hospital mortality risk with a logistic model of first-day features.

    Trains on stays before `holdout_start`. Writes the model to `<output>/model`, holdout metrics to `<output>/quality`.
    """
    study = open_study(spark, data)
    stays = study.feature_table.frame.selectExpr(
        "*", "if(hospital_expire_flag IN (0, 1), hospital_expire_flag, NULL) AS _died"
    ).withColumn(
        "_fitted", is_before("_intime", holdout_start) & F.expr("_died IS NOT NULL")
    )
    model = _fit_model(study, stays, "_died", "logit")
    predictions = materialize(
        model.predict(stays, "_risk").selectExpr(
            "stay_id", "_fitted AS fitted", "_died AS died", "_risk AS risk"
        )
    )
    holdout = predictions.filter("NOT fitted")
    metrics = compute_auc(
        holdout, ["fitted"], "risk", "died", max_group_rows=study.stored_cohort.count
    )
    _save_model(
        model, metrics.drop("fitted"), resolve_output_folder(spark, output, "mortality")
    )
    return predictions


def stay_length_model(
    spark: SparkSession,
    data: StudyInput,
    *,
    holdout_start: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Predict ICU length of stay in days with a log-linear model of first-day features.

    Trains on stays before `holdout_start`. Writes the model to `<output>/model`, holdout metrics to `<output>/quality`.
    """
    study = open_study(spark, data)
    has_label = finite_or_null("icu_los_days").isNotNull()
    stays = study.feature_table.frame.withColumn(
        "_fitted", is_before("_intime", holdout_start) & has_label
    )
    model = _fit_model(study, stays, "icu_los_days", "log")
    predictions = materialize(
        model.predict(stays, "_days").selectExpr(
            "stay_id",
            "_fitted AS fitted",
            "icu_los_days AS actual_days",
            "_days AS predicted_days",
        )
    )
    metrics = (
        predictions.filter("NOT fitted")
        .filter(finite_or_null("actual_days").isNotNull())
        .selectExpr(
            "count(*) AS stay_count",
            "avg(abs(predicted_days - actual_days)) AS mean_abs_error",
            """try_divide(covar_pop(predicted_days, actual_days), stddev_pop(predicted_days) * stddev_pop(actual_days))
           AS correlation""",
        )
    )
    _save_model(model, metrics, resolve_output_folder(spark, output, "stay-length"))
    return predictions
