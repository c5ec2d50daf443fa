"""End-to-end default-risk scoring jobs: validation, cross-validation, refit, scores and reports.

Two jobs share one flow and differ in their features and model settings:

- the full job uses the 153-feature matrix built from all seven tables
  (learning rate 0.05, feature sample 0.7);
- the baseline job uses the application columns only, strings label-encoded
  on the training applicants (learning rate 0.1, feature sample 0.5).

Flow: the training rows are written once as a table and binned; a holdout fit (80/20, seed 42, up to 4096
rounds) and seven stratified fold fits (seed 1337, up to 3000 rounds) are trained together, each stopping after 50
rounds without a higher validation AUC; the final model is refit on every labelled applicant for
floor(1.1 x mean best round) rounds and scores the test applicants; split-count importances and CSV reports follow.

All results are stored under the session's shared checkpoint folder, in a folder named by the job, its settings
and a fingerprint of the input tables. Each run writes to a folder of its own there and marks it when it is
complete. Queries read the first complete run, so runs that start at the same time don't disturb each other.
"""

from __future__ import annotations

import datetime as _dt
import math
import threading
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.boosting import (
    BinnedRows,
    BoostParams,
    Fit,
    Trees,
    bin_rows,
    held_out_bits,
    node_table,
    positive_probability,
    read_nodes,
    split_counts,
    training_edges,
)
from riskfold.operators.quantiles import feature_rows
from riskfold.operators.splits import holdout_split, stratified_folds
from riskfold.plans.credit_encodings import category_dictionary, string_columns
from riskfold.plans.feature_matrix import FEATURES, feature_matrix_wide, features_for_keys
from riskfold.session import shared_dir
from riskfold.sources.store import first_complete, mark_complete, paths_fingerprint
from riskfold.sources.ingest import read_declared
from riskfold.sources.schemas import CREDIT_SCHEMAS
from riskfold.sources.tables import CreditTables, load_credit_tables, table_path

KEY, LABEL = "SK_ID_CURR", "TARGET"
JOB_VERSION = "4"


@dataclass(frozen=True)
class JobSpec:
    name: str
    params: BoostParams
    max_rounds: int = 3000
    holdout_max_rounds: int = 4096
    patience: int = 50
    n_folds: int = 7
    fold_seed: int = 1337
    holdout_seed: int = 42
    holdout_share: float = 0.2
    final_round_factor: float = 1.1
    top_k: int = 40
    tables: tuple[str, ...] = field(default=())


FULL_JOB = JobSpec(
    name="full",
    params=BoostParams(max_depth=4, step_size=0.05, subsample=0.7, feature_subset=0.7, seed=1337),
    tables=(
        "application_train", "application_test", "bureau", "previous_application",
        "pos_cash_balance", "credit_card_balance", "installments_payments",
    ),
)
BASELINE_JOB = JobSpec(
    name="baseline",
    params=BoostParams(max_depth=4, step_size=0.1, subsample=0.7, feature_subset=0.5, seed=1337),
    tables=("application_train", "application_test"),
)


# ---------------------------------------------------------------- features per job


def full_job_features(t: CreditTables, dictionary: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """(SK_ID_CURR, split, TARGET, 153 features) and the feature names."""
    return feature_matrix_wide(t, dictionary), list(FEATURES)


def baseline_job_features(t: CreditTables, dictionary: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Application columns with strings coded by a train-fitted dictionary; unseen test values fail."""
    from riskfold.operators.encoders import label_encode

    cols = string_columns(t.application_train)
    train, test, _ = label_encode(t.application_train, t.application_test, cols, unseen_error=True)
    features = [c for c in t.application_train.columns if c not in (KEY, LABEL)]
    rows = train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")).withColumn(LABEL, F.lit(None).cast("int"))
    )
    return rows.select(KEY, "split", F.col(LABEL).cast("int").alias(LABEL), *features), features


_FEATURES_OF = {"full": full_job_features, "baseline": baseline_job_features}


# ---------------------------------------------------------------- the job


@dataclass
class JobResult:
    folder: str
    features: list[str]
    info: dict

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")

    def model(self, spark: SparkSession) -> Trees:
        return read_nodes(self.table(spark, "final_model"), self.features)

    def training(self, spark: SparkSession) -> BinnedRows:
        """The binned training rows; bit 0 of ``valid`` marks the holdout, the next bits mark the folds."""
        edges = {r["feature"]: np.array(r["edges"], np.float32) for r in self.table(spark, "bin_edges").collect()}
        return BinnedRows(self.table(spark, "binned"), [edges[f] for f in self.features])


def job_folder(spark: SparkSession, base_dir: str, spec: JobSpec) -> str:
    """Result folder of a job: named by its settings and the file metadata of its inputs."""
    paths = {n: table_path(base_dir, n) for n in spec.tables}
    digest = paths_fingerprint(spark, paths, {"spec": repr(spec), "version": JOB_VERSION})
    return shared_dir(spark, "riskfold-jobs", f"{spec.name}-{digest}")


_FOLDER_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _folder_lock(folder: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _FOLDER_LOCKS.setdefault(folder, threading.Lock())


def run_job(spark: SparkSession, base_dir: str, spec: JobSpec) -> JobResult:
    """Run the scoring job once per input and settings; later calls reuse the stored results.

    Calls for the same job folder from several threads of one application
    are serialised, so the second caller waits and then reuses the result.
    """
    t = load_credit_tables(spark, base_dir)
    if spec.name == "baseline":
        # The baseline reads its two files against their declared schemas; a drifted file fails here.
        declared = {n: read_declared(spark, table_path(base_dir, n), CREDIT_SCHEMAS[n]) for n in spec.tables}
        t = t.replace(**declared)
    folder = job_folder(spark, base_dir, spec)
    with _folder_lock(folder):
        done = first_complete(spark, folder)
        if done is None:
            _run_job(spark, t, spec, f"{folder}/{uuid.uuid4().hex}")
            done = first_complete(spark, folder)
        return JobResult(done["folder"], done["features"], done)


def _labelled_rows(wide: DataFrame, spec: JobSpec, features: list[str]) -> DataFrame:
    """The training table: key, label, fold, holdout, the row's draws, the models that hold it out, and its features."""
    train = wide.where(F.col("split") == "train")
    folds = stratified_folds(train.select(KEY, LABEL), KEY, LABEL, spec.n_folds, spec.fold_seed).select(KEY, "fold")
    holdout = holdout_split(train.select(KEY), KEY, spec.holdout_share, spec.holdout_seed, "holdout").select(KEY, "holdout")
    groups = [F.col("holdout") == "holdout", *(F.col("fold") == f for f in range(spec.n_folds))]
    keep = [KEY, F.col(LABEL).cast("double").alias("label"), "fold", "holdout", F.xxhash64(KEY).alias("draw"), held_out_bits(*groups).alias("valid")]
    return feature_rows(train.join(folds, KEY).join(holdout, KEY), keep, features)


def _run_job(spark: SparkSession, t: CreditTables, spec: JobSpec, folder: str) -> None:
    started = _dt.datetime.now(_dt.timezone.utc)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    dictionary = stored("dictionary", category_dictionary(t)) if spec.name == "full" else None
    wide, features = _FEATURES_OF[spec.name](t, dictionary)
    wide = stored("features", wide)
    labelled = stored("training", _labelled_rows(wide, spec, features))
    edges = training_edges(labelled, len(features), spec.params)
    stored("bin_edges", spark.createDataFrame([(f, e.tolist()) for f, e in zip(features, edges, strict=True)], "feature string, edges array<float>"))
    rows = BinnedRows(stored("binned", bin_rows(labelled, edges)), edges)

    fits = [Fit(spec.holdout_max_rounds, 0, spec.patience), *(Fit(spec.max_rounds, f + 1, spec.patience) for f in range(spec.n_folds))]
    # Rounds don't depend on how many follow, so the final model can be trained along and cut to its length.
    holdout, *folds, every = rows.fit([*fits, Fit(int(spec.max_rounds * spec.final_round_factor), follows=True)], spec.params)
    sizes = {r["holdout"]: r["count"] for r in labelled.groupBy("holdout").count().collect()}
    stored("holdout", spark.createDataFrame(
        [(holdout.best_round, holdout.best_auc, sizes.get("fit", 0), sizes.get("holdout", 0), len(holdout.trees))],
        "best_round int, auc double, n_fit bigint, n_holdout bigint, rounds_trained int",
    ))
    stored("holdout_curve", spark.createDataFrame(list(enumerate(holdout.curve, 1)), "round int, auc double"))
    for f, fitted in enumerate(folds):
        own = labelled.where(F.col("fold") == f)
        positive_probability(fitted.trees[: fitted.best_round], own, KEY, "oof_score").write.parquet(f"{folder}/oof/fold={f}")
    cv = stored("cv", spark.createDataFrame([(f, r.best_round, r.best_auc) for f, r in enumerate(folds)], "fold int, best_round int, auc double"))
    final_rounds = max(1, int(stored("cv_summary", cross_validation_summary_of(cv, spec.final_round_factor)).first()["final_rounds"]))

    final = every.trees[:final_rounds]
    if len(final) < final_rounds:
        final = rows.fit([Fit(final_rounds)], spec.params)[0].trees
    nodes = stored("final_model", node_table(spark, final, features))
    stored("predictions", score_applicants(final, wide.where(F.col("split") == "test"), features))
    stored("importance", split_counts(nodes))
    _write_reports(spark, folder, started, holdout.best_auc, spec.top_k)
    info = {
        "folder": folder,
        "features": features,
        "final_rounds": final_rounds,
        "holdout_auc": holdout.best_auc,
        "started": started.isoformat(),
        "job": spec.name,
    }
    mark_complete(spark, folder, info)


def cross_validation_summary_of(cv: DataFrame, factor: float = 1.1) -> DataFrame:
    """Mean and population std of fold AUC and best round; final rounds = floor(factor x mean round)."""
    return cv.agg(
        F.avg("auc").alias("auc_mean"),
        F.stddev_pop("auc").alias("auc_std"),
        F.avg(F.col("best_round").cast("double")).alias("best_round_mean"),
        F.stddev_pop(F.col("best_round").cast("double")).alias("best_round_std"),
    ).withColumn("final_rounds", F.floor(F.col("best_round_mean") * F.lit(factor) + F.lit(1e-9)).cast("int"))


def top_features(importance: DataFrame, k: int = 40) -> DataFrame:
    """(rank, feature, importance): the k most used features, ties by name."""
    top = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int").alias("rank"),
        "feature",
        "importance",
    )


def _write_reports(spark: SparkSession, folder: str, started: _dt.datetime, holdout_auc: float | None, k: int) -> None:
    """Predictions, all used features by name and the top features, as CSV with header.

    Report folders are named by the run's start time and its holdout AUC.
    """
    stamp = started.strftime("%Y%m%dT%H%M%SZ")
    score = "nan" if holdout_auc is None or math.isnan(holdout_auc) else f"{holdout_auc:.5f}"
    base = f"{folder}/reports"
    spark.read.parquet(f"{folder}/predictions").write.mode("overwrite").option("header", True).csv(
        f"{base}/predictions_{stamp}_auc{score}"
    )
    importance = spark.read.parquet(f"{folder}/importance")
    importance.orderBy("feature").coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{base}/feature_importance_{stamp}_auc{score}"
    )
    top_features(importance, k).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{base}/top_features_{stamp}_auc{score}"
    )


# ---------------------------------------------------------------- queries


def full_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of default per test applicant from the full job."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "predictions")


def baseline_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of default per test applicant from the application-only baseline job."""
    return run_job(spark, base_dir, BASELINE_JOB).table(spark, "predictions")


def holdout_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best round, holdout AUC at that round and the fit/holdout sizes."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "holdout").select("best_round", "auc", "n_fit", "n_holdout")


def holdout_auc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout AUC after each boosting round of the holdout fit."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "holdout_curve")


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best round and AUC of each of the seven folds."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "cv")


def cross_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of fold AUCs and rounds, and the final round count."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "cv_summary")


def oof_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled applicant scored by the fold model that did not see it."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "oof").select(KEY, F.col("fold").cast("int"), "oof_score")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split counts per feature in the final model."""
    return run_job(spark, base_dir, FULL_JOB).table(spark, "importance")


def top_feature_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 40 most used features of the final model."""
    return top_features(run_job(spark, base_dir, FULL_JOB).table(spark, "importance"), FULL_JOB.top_k)


def boosted_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final model, fitted on all labelled applicants: one row per tree with its size and the largest step of a leaf."""
    nodes = run_job(spark, base_dir, FULL_JOB).table(spark, "final_model")
    splits = F.count_if(F.col("feature").isNotNull())
    return nodes.groupBy("round").agg(F.count("*").alias("n_nodes"), splits.alias("n_splits"), F.max(F.abs("value")).alias("largest_step"))


def score_applicants(model: Trees, wide: DataFrame, features: list[str]) -> DataFrame:
    """(SK_ID_CURR, TARGET probability) for every row of a feature table."""
    return positive_probability(model, feature_rows(wide, [KEY], features), KEY, LABEL)


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the test applicants' current features with the saved final model and dictionary."""
    res = run_job(spark, base_dir, FULL_JOB)
    wide = feature_matrix_wide(load_credit_tables(spark, base_dir), res.table(spark, "dictionary"))
    return score_applicants(res.model(spark), wide.where(F.col("split") == "test"), res.features)


def stream_features(spark: SparkSession, base_dir: str, job: JobResult, new_applicants: DataFrame) -> DataFrame:
    """Feature rows of newly arrived test applicants, using the job's saved dictionary."""
    t = load_credit_tables(spark, base_dir)
    t = t.replace(application_test=new_applicants.select(*t.application_test.columns))
    keys = new_applicants.select(KEY)
    return features_for_keys(t, keys, job.table(spark, "dictionary")).where(F.col("split") == "test")
