"""Model jobs: labels, encodings, splits, oversampling, training, scoring and explanations.

Fitted models are stored under the working folder by a fingerprint of the
input files, the library's code and the model's parameters. Scoring and
explanation jobs reuse them; a change to any of the three gets a fresh fit.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.ml import er_wait, features, metrics, readmission, smote, splits
from wardline.ml.features import ER_FEATURES, ER_TARGET, LABEL, READMISSION_FEATURES
from wardline.ml.metrics import regression_summary
from wardline.plans import cleaning
from wardline.operators.stats import apply_codes, pearson_with
from wardline.plans.inputs import CleanInputs
from wardline.sources.tables import fingerprint, path_exists, table_path, write_parquet
from wardline.sources.workspace import code_tag, dataset_folder, stored

log = logging.getLogger(__name__)

RISK_TOP_FEATURES = 8
IMPORTANCE_TOP = 10
SAMPLE_SIZE = 500
# A feature that follows the target this closely gives the answer away.
LEAK_CORRELATION = 0.95
CLASS_NAMES = {"0": "Not Readmitted", "1": "Readmitted"}
COMPARED_IDENTITIES = [("name",), ("name", "gender"), ("name", "gender", "blood_type")]
AUDITED_GROUPS = ["gender", "age_group", "insurance_provider"]


def _model_dir(inputs: CleanInputs, model: str, *parts: str, **parameters) -> str:
    """Where a model and its results are kept for this input, code and set of parameters."""
    data = fingerprint(inputs.spark, [table_path(inputs.input_dir, t) for t in ("admissions", "er_visits")])
    chosen = [f"{name}-{value}" for name, value in sorted(parameters.items())]
    return dataset_folder(inputs.spark, inputs.input_dir, "models", data, code_tag(), "-".join([model, *chosen]), *parts)


# --------------------------------------------------------------- readmission


def readmission_labels(inputs: CleanInputs) -> DataFrame:
    return features.readmission_labels(inputs.admissions)


def readmission_identity_comparison(inputs: CleanInputs) -> DataFrame:
    """How far readmission counts depend on what identifies a patient, since different people can share a name."""
    return features.identity_comparison(inputs.admissions, COMPARED_IDENTITIES)


def readmission_rate(inputs: CleanInputs) -> DataFrame:
    """Admissions, readmissions within 30 days, and the rate in percent."""
    labels = readmission_labels(inputs)
    agg = labels.agg(F.count(F.lit(1)).alias("admissions"), F.count_if(F.col(LABEL) == 1).alias("readmitted"))
    return agg.select(
        F.col("admissions").cast("long"),
        F.col("readmitted").cast("long"),
        F.try_divide(F.col("readmitted") * 100.0, F.col("admissions").cast("double")).alias("rate_pct"),
    )


def label_encoding_maps(inputs: CleanInputs) -> DataFrame:
    return features.encoding_maps(inputs.admissions, inputs.er_visits)


def _readmission_frame(inputs: CleanInputs) -> tuple[DataFrame, DataFrame]:
    """Labelled, coded admissions with their split, and the readmission code table."""
    codes = stored(features.readmission_codes(inputs.admissions), "codes")
    labelled = stored(features.labelled_admissions(inputs.admissions), "labelled")
    split = splits.stratified_split(labelled.select("admission_id", LABEL), "admission_id", LABEL)
    encoded = readmission.encode(labelled, codes).join(split.select("admission_id", "split"), "admission_id")
    return encoded, codes


def readmission_split(inputs: CleanInputs) -> DataFrame:
    labelled = readmission_labels(inputs).select("admission_id", LABEL)
    return splits.stratified_split(labelled, "admission_id", LABEL).select("admission_id", LABEL, "split")


def explanation_sample(inputs: CleanInputs) -> DataFrame:
    test = readmission_split(inputs).where(F.col("split") == "test")
    return splits.explanation_sample(test, "admission_id", SAMPLE_SIZE)


def _smote_rows(train: DataFrame) -> DataFrame:
    return smote.oversample(train, "admission_id", LABEL, READMISSION_FEATURES)


def readmission_smote_oversample(inputs: CleanInputs) -> DataFrame:
    encoded, _ = _readmission_frame(inputs)
    return _smote_rows(encoded.where(F.col("split") == "train"))


def _train_test(inputs: CleanInputs) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Complete coded rows for training and for the test, written once for the iterative fits, and the codes."""
    encoded, codes = _readmission_frame(inputs)
    usable = readmission.complete(encoded).select("admission_id", LABEL, "split", *READMISSION_FEATURES)
    usable = stored(usable, "coded")
    return usable.where(F.col("split") == "train"), usable.where(F.col("split") == "test"), codes


def readmission_model_training(inputs: CleanInputs, trees: int = readmission.TREES) -> DataFrame:
    """Train the five variants, save the deployed bundle, reload it and check its test scores.

    Beside the comparison, the confusion counts and a per-class
    classification report of every variant are written to the model folder.
    """
    spark = inputs.spark
    train, test, codes = _train_test(inputs)
    smote_train = stored(_smote_rows(train), "oversampled")
    result = readmission.compare_models(train, test, smote_train, codes, trees)
    deployed = _model_dir(inputs, "readmission_deployed")
    result.bundle.save(deployed)
    readmission.verify_reload(spark, result.bundle, deployed, test)
    path = _model_dir(inputs, "readmission", trees=trees)
    write_parquet(result.sweep, f"{path}/threshold_sweep")
    write_parquet(result.confusion, f"{path}/confusion")
    write_parquet(metrics.classification_report(spark.read.parquet(f"{path}/confusion")), f"{path}/classification_report")
    write_parquet(result.summary, f"{path}/comparison")
    return spark.read.parquet(f"{path}/comparison")


def _trained(inputs: CleanInputs, table: str, trees: int = readmission.TREES) -> DataFrame:
    """A table that the readmission training job writes, training first when it is missing."""
    path = _model_dir(inputs, "readmission", table, trees=trees)
    if not path_exists(inputs.spark, f"{path}/_SUCCESS"):
        readmission_model_training(inputs, trees)
    return inputs.spark.read.parquet(path)


def readmission_confusion_matrix(inputs: CleanInputs) -> DataFrame:
    """Test admissions of every model by actual and predicted class, empty cells as 0."""
    return metrics.confusion_cells(_trained(inputs, "confusion"))


def readmission_classification_report(inputs: CleanInputs) -> DataFrame:
    """Precision, recall, F1 and support of every model by class, with accuracy and means.

    The accuracy row holds the accuracy in ``f1`` and no precision or recall.
    """
    names = F.create_map(*[F.lit(x) for pair in CLASS_NAMES.items() for x in pair])
    report = metrics.classification_report(_trained(inputs, "confusion"))
    per_class = F.col("label") != "accuracy"
    return report.select(
        "model",
        F.coalesce(names[F.col("label")], F.col("label")).alias("class"),
        F.when(per_class, F.col("precision")).alias("precision"),
        F.when(per_class, F.col("recall")).alias("recall"),
        "f1",
        "support",
    )


def _scored_test_rows(inputs: CleanInputs) -> DataFrame:
    """The complete test admissions with the deployed model's probability."""
    bundle = deployed_bundle(inputs)
    encoded, _ = _readmission_frame(inputs)
    return readmission.score_rows(bundle, readmission.complete(encoded.where(F.col("split") == "test")))


def readmission_calibration(inputs: CleanInputs) -> DataFrame:
    """Predicted and observed readmissions of the test admissions, per tenth of the probability scale."""
    return metrics.calibration(_scored_test_rows(inputs), LABEL, "readmission_probability")


def readmission_fairness_audit(inputs: CleanInputs) -> DataFrame:
    """Errors of the deployed model on the test admissions of each patient group."""
    groups = inputs.admissions.select("admission_id", *[F.col(a).alias(f"_{a}") for a in AUDITED_GROUPS])
    scored = _scored_test_rows(inputs).join(groups, "admission_id")
    attribute = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_{a}").alias("value")) for a in AUDITED_GROUPS])
    )
    actual, flagged = F.col(LABEL) == 1, F.col("flagged")
    return (
        scored.select(attribute.alias("_g"), LABEL, (F.col("readmission_probability") >= readmission.DEFAULT_THRESHOLD).alias("flagged"))
        .groupBy("_g.attribute", "_g.value")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count_if(actual).alias("readmitted"),
            F.count_if(flagged).alias("flagged"),
            F.avg(F.when(actual, flagged.cast("double"))).alias("recall"),
            F.avg(F.when(~actual, flagged.cast("double"))).alias("false_positive_rate"),
            F.avg(F.when(flagged, actual.cast("double"))).alias("precision"),
        )
    )


def readmission_threshold_sweep(inputs: CleanInputs, trees: int = readmission.TREES) -> DataFrame:
    """Precision, recall and F1 of the boosted model at the five thresholds."""
    path = _model_dir(inputs, "readmission", trees=trees)
    if path_exists(inputs.spark, f"{path}/threshold_sweep/_SUCCESS"):
        return inputs.spark.read.parquet(f"{path}/threshold_sweep")
    train, test, _ = _train_test(inputs)
    pos, neg = [int(v) for v in train.agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) != 1)).first()]
    gbt = readmission.fit_boosted(train, neg / pos if pos else 1.0, trees)
    scored = test.withColumn("p", readmission.boosted_probability(gbt))
    write_parquet(metrics.threshold_sweep(scored, LABEL, "p", readmission.SWEEP_THRESHOLDS), f"{path}/threshold_sweep")
    return inputs.spark.read.parquet(f"{path}/threshold_sweep")


def deployed_bundle_path(inputs: CleanInputs) -> str:
    """Folder of the saved readmission bundle for this input, fitting the logistic model when none exists."""
    path = _model_dir(inputs, "readmission_deployed")
    if not readmission.bundle_exists(inputs.spark, path):
        train, _, codes = _train_test(inputs)
        readmission.fit_logistic(train, codes).save(path)
    return path


def deployed_bundle(inputs: CleanInputs) -> readmission.Bundle:
    """The saved readmission bundle for this input."""
    return readmission.Bundle.load(inputs.spark, deployed_bundle_path(inputs))


def risk_scoring(inputs: CleanInputs) -> DataFrame:
    return readmission.score_requests(inputs.risk_requests, deployed_bundle(inputs))


def risk_explanations(inputs: CleanInputs) -> DataFrame:
    return readmission.explain_requests(inputs.risk_requests, deployed_bundle(inputs), RISK_TOP_FEATURES)


def readmission_contributions(inputs: CleanInputs) -> DataFrame:
    bundle = deployed_bundle(inputs)
    encoded = readmission.encode(features.labelled_admissions(inputs.admissions), bundle.codes)
    return readmission.admission_contributions(encoded, bundle)


# ------------------------------------------------------------------ ER wait


def _er_frame(inputs: CleanInputs) -> DataFrame:
    rows = features.modelled_visits(inputs.er_visits)
    codes = stored(features.er_wait_codes(inputs.er_visits), "codes")
    coded = apply_codes(rows, codes, features.ER_TEXT)
    coded = coded.withColumns({c: F.col(c).cast("double") for c in ER_FEATURES})
    split = splits.random_split(coded.select("source_row"), "source_row")
    return coded.join(split, "source_row")


def leaking_features(rows: DataFrame, columns: list[str], target: str, limit: float = LEAK_CORRELATION) -> list[str]:
    """The columns whose correlation with ``target`` is at least ``limit`` either way; each is logged."""
    found = pearson_with(rows, columns, target).where(F.abs("correlation") >= limit).collect()
    for r in found:
        log.warning("%s leaks the target %s: correlation %.3f", r.feature, target, r.correlation)
    return sorted(r.feature for r in found)


def er_wait_model_training(inputs: CleanInputs, trees: int = er_wait.TREES) -> DataFrame:
    """Fit the linear baseline and boosted trees; report test error; keep the boosted model.

    Fails before training if a feature leaks the target.
    """
    spark = inputs.spark
    data = stored(_er_frame(inputs).select("source_row", ER_TARGET, "split", *ER_FEATURES), "coded")
    leaks = leaking_features(data, ER_FEATURES, ER_TARGET)
    if leaks:
        raise ValueError(f"features leak {ER_TARGET}: {', '.join(leaks)}")
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    with ThreadPoolExecutor(max_workers=2) as pool:
        linear_job = pool.submit(er_wait.fit_linear, train)
        boosted_job = pool.submit(er_wait.fit_boosted, train, ER_FEATURES, trees)
        (lin, means, stds), gbt = linear_job.result(), boosted_job.result()
    path = _model_dir(inputs, "er_wait", trees=trees)
    gbt.write().overwrite().save(f"{path}/boosted")
    lin_scored = er_wait.predict_linear(lin, means, stds, test)
    gbt_scored = er_wait.predict_boosted(gbt, test)
    out = regression_summary(lin_scored, "linear_regression", ER_TARGET, "prediction").unionByName(
        regression_summary(gbt_scored, "boosted_trees", ER_TARGET, "prediction")
    )
    write_parquet(out, f"{path}/comparison")
    predictions = gbt_scored.withColumnRenamed("prediction", "boosted_trees_min")
    predictions = er_wait.predict_linear(lin, means, stds, predictions).select(
        "source_row",
        F.col(ER_TARGET).cast("long"),
        F.col("prediction").alias("linear_regression_min"),
        "boosted_trees_min",
    )
    write_parquet(predictions, f"{path}/test_predictions")
    return spark.read.parquet(f"{path}/comparison")


def er_wait_test_predictions(inputs: CleanInputs, trees: int = er_wait.TREES) -> DataFrame:
    """Actual wait and both models' predictions for every test visit, training first when there are none."""
    path = _model_dir(inputs, "er_wait", "test_predictions", trees=trees)
    if not path_exists(inputs.spark, f"{path}/_SUCCESS"):
        er_wait_model_training(inputs, trees)
    return inputs.spark.read.parquet(path)


def _boosted_path(inputs: CleanInputs, trees: int = er_wait.TREES) -> str:
    spark = inputs.spark
    path = _model_dir(inputs, "er_wait", "boosted", trees=trees)
    if not path_exists(spark, f"{path}/data"):
        data = stored(_er_frame(inputs).select(ER_TARGET, "split", *ER_FEATURES), "coded")
        er_wait.fit_boosted(data.where(F.col("split") == "train"), trees=trees).write().overwrite().save(path)
    return path


def er_wait_contributions(inputs: CleanInputs) -> DataFrame:
    """Exact Shapley contributions of the boosted wait model for every modelled visit."""
    path = _boosted_path(inputs)
    leaves = er_wait.leaf_table(inputs.spark, path, len(ER_FEATURES))
    return er_wait.contributions(_er_frame(inputs), "source_row", leaves)


def feature_importance(inputs: CleanInputs) -> DataFrame:
    """Top ten features per model by mean absolute contribution, stacked."""
    readm = readmission_contributions(inputs).withColumn("model", F.lit("readmission"))
    er = er_wait_contributions(inputs).drop("source_row").withColumn("model", F.lit("er_wait"))
    both = readm.drop("admission_id").unionByName(er)
    means = both.groupBy("model", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_shap"))
    # One row per model and feature: a small window.
    w = Window.partitionBy("model").orderBy(F.desc("mean_abs_shap"), "feature")
    top = means.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= IMPORTANCE_TOP)
    return top.select("feature", "mean_abs_shap", "model")


# ------------------------------------------------- check SQL (DuckDB)

READMISSION_LABELS_SQL = f"""
WITH clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL}),
nxt AS (
  SELECT admission_id, name, date_of_admission, discharge_date,
    CASE WHEN name IS NULL THEN NULL ELSE lead(date_of_admission) OVER (
      PARTITION BY name ORDER BY date_of_admission ASC NULLS LAST, admission_id) END AS next_admission_date
  FROM clean_admissions
)
SELECT admission_id, name, date_of_admission, discharge_date, next_admission_date,
  CAST(date_diff('day', discharge_date, next_admission_date) AS INTEGER) AS days_to_readmission,
  CAST(COALESCE(date_diff('day', discharge_date, next_admission_date) BETWEEN 0 AND 30, false) AS INTEGER) AS readmitted_30d
FROM nxt
"""

READMISSION_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS admissions, CAST(sum(readmitted_30d) AS BIGINT) AS readmitted,
  sum(readmitted_30d) * 100.0 / count(*) AS rate_pct
FROM ({READMISSION_LABELS_SQL})
"""


def _codes_sql(model: str, table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{model}' AS model, '{c}' AS feature, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS value FROM {table} WHERE {c} IS NOT NULL)"
        for c in columns
    )


_MODELLED_ROWS = " AND ".join(f"{c} IS NOT NULL" for c in ER_FEATURES + [ER_TARGET])
LABEL_ENCODING_MAPS_SQL = f"""
WITH clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL}),
clean_er_visits AS ({cleaning.CLEAN_ER_VISITS_SQL}),
modelled AS (SELECT * FROM clean_er_visits WHERE {_MODELLED_ROWS})
{_codes_sql("readmission", "clean_admissions", features.READMISSION_TEXT)}
UNION ALL {_codes_sql("er_wait", "modelled", features.ER_TEXT)}
"""
