"""Jobs that fit models on the feature table and publish them."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from pedalcast.functions.metrics import mean_absolute_error, with_figures
from pedalcast.functions.serving import DEFAULT_SEED
from pedalcast.models.backtesting import Holdout
from pedalcast.models.boosting import (
    Boosting,
    TrainingSet,
    fit_boosted_trees,
    fit_candidates,
)
from pedalcast.models.ensemble import DEMAND_MODEL, Ensemble
from pedalcast.models.evaluation import compute_error_curve
from pedalcast.models.importance import TOP_N_FEATURES, get_top_features
from pedalcast.operators.splitting import filter_complete_rows, random_test_condition
from pedalcast.runtime import cached, run_concurrently, checkpoint_reliably
from pedalcast.schemas import (
    FEATURE_KEY,
    FEATURES_SCHEMA,
    HOUR_COL,
    INPUT_COLUMNS,
    LABEL_COL,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import TableSpec

log = logging.getLogger(__name__)

TUNING_GRID = tuple(
    Boosting(max_leaves=leaves, learning_rate=rate)
    for leaves in (8, 32)
    for rate in (0.1, 0.3)
)
# Model inputs in order, followed by the label; the hour is included to identify each row.
_MATRIX = StructType(
    [FEATURES_SCHEMA[name] for name in (*INPUT_COLUMNS, LABEL_COL, HOUR_COL)]
)
TRAINING_MATRIX = TableSpec("training_matrix", _MATRIX)
TEST_MATRIX = TableSpec("test_matrix", _MATRIX)


def export_split(store: Store, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the train/test split to two tables and return their rows with an ``is_test`` flag."""
    complete_rows = filter_complete_rows(store.features.read())
    is_test = random_test_condition(complete_rows, seed=seed)

    def write_split(spec: TableSpec, is_test_split: bool) -> DataFrame:
        table = store.table(spec)
        table.replace(complete_rows.filter(is_test == is_test_split))
        return table.read().select(
            *FEATURES_SCHEMA.names, lit(is_test_split).alias("is_test")
        )

    training_rows, test_rows = run_concurrently(
        store.spark,
        partial(write_split, TRAINING_MATRIX, False),
        partial(write_split, TEST_MATRIX, True),
    )
    return training_rows.unionByName(test_rows)


@dataclass(frozen=True)
class TrainingRun:
    """Training result: input row count, published version and scores for all complete rows."""

    rows_loaded: int
    version: int
    scores: DataFrame


def run_training(
    store: Store,
    model_name: str = DEMAND_MODEL,
    settings: Boosting = Boosting(),
    run_id: str | None = None,
) -> TrainingRun:
    """Fit the demand model on the store's feature table and publish it as the next version.

    Rows with nulls are dropped and a random 10% of the rest is held out. The registry entry records
    the holdout ``mae`` and ``baseline_mae``, the MAE of always predicting the mean training target.
    """
    features = store.features.read()
    rows_loaded = features.count()
    log.info("loaded %d rows from %s", rows_loaded, store.features.path)
    complete_rows = filter_complete_rows(features)
    # The null check scans every column, so cache just the three needed by the split's passes.
    with cached(complete_rows.select(*FEATURE_KEY, LABEL_COL)) as targets:
        is_test = random_test_condition(targets, seed=settings.seed)
        training_set = replace(
            TrainingSet.of(targets.filter(~is_test)),
            rows=complete_rows.filter(~is_test),
        )
    model = fit_boosted_trees(training_set, settings)

    errors = complete_rows.filter(is_test).agg(
        mean_absolute_error(model.score()).alias("mae"),
        mean_absolute_error(lit(training_set.mean_target)).alias("baseline_mae"),
    )
    metrics = errors.first().asDict()
    description = (
        f"Boosted trees on lag and calendar inputs, fitted on {training_set.size} rows"
    )
    version = store.models.publish(
        model_name, model, description, metrics, training_set.example(), run_id
    )
    log.info(
        "published %s version %d with mae %.3f", model_name, version, metrics["mae"]
    )

    scores = complete_rows.select(
        *FEATURE_KEY,
        LABEL_COL,
        is_test.alias("is_test"),
        store.models.load(model_name, version).score().alias("score"),
        lit(version).cast("long").alias("model_version"),
    )
    return TrainingRun(rows_loaded, version, with_figures(scores, mae=metrics["mae"]))


def challenge_serving_model(
    store: Store, model_name: str = DEMAND_MODEL, settings: Boosting = Boosting()
) -> DataFrame:
    """Train a challenger, then publish and promote it only if it beats the serving version's MAE.

    Both are scored on the last two weeks, held out from the challenger. Returns the scored rows.
    """
    serving_version = store.models.serving_version(model_name)
    champion = store.models.load(model_name, serving_version)
    holdout = Holdout.of_recent(store.features.read())
    challenger = fit_boosted_trees(holdout.training, settings)
    scores, mae = holdout.score(
        champion_score=champion.score(), challenger_score=challenger.score()
    )
    champion_mae = mae["champion_score"]
    challenger_mae = mae["challenger_score"]

    promoted = challenger_mae < champion_mae
    if promoted:
        description = f"Beat version {serving_version} on the last two weeks"
        serving_version = store.models.publish(
            model_name,
            challenger,
            description,
            {"mae": challenger_mae},
            holdout.training.example(),
        )
    store.models.serve(model_name, serving_version)
    promotion_cols = {
        "promoted": lit(promoted),
        "serving_version": lit(serving_version).cast("long"),
    }
    scores_with_metrics = with_figures(
        scores, champion_mae=champion_mae, challenger_mae=challenger_mae
    )
    return scores_with_metrics.withColumns(promotion_cols)


def train_on_top_features(
    store: Store,
    model_name: str = DEMAND_MODEL,
    n_features: int = TOP_N_FEATURES,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train and publish ``demand_top<n>`` on the serving model's top features by split count.

    Returns the smaller model's scores on the holdout set (the last two weeks).
    """
    version = store.models.serving_version(model_name)
    top_features = get_top_features(
        store.models.trees_of(model_name, version), n_features
    )
    feature_names = [
        row["feature"]
        for row in top_features.orderBy(desc("position")).take(n_features)
    ]

    holdout = Holdout.of_recent(store.features.read())
    model = fit_boosted_trees(holdout.training, settings, feature_names)
    scores, mae = holdout.score(score=model.score(), baseline=holdout.baseline)
    metrics = {"mae": mae["score"], "baseline_mae": mae["baseline"]}
    description = f"The {n_features} most used inputs of {model_name} version {version}"
    store.models.publish(
        f"demand_top{n_features}",
        model,
        description,
        metrics,
        holdout.training.example(feature_names),
    )
    result = scores.drop("baseline").withColumn(
        "input_names", lit(",".join(feature_names))
    )
    return with_figures(result, **metrics)


@dataclass(frozen=True)
class _Candidate:
    settings: Boosting
    model: Ensemble
    mae: float


def tune_hyperparameters(
    store: Store,
    model_name: str = "demand_tuned",
    grid: Sequence[Boosting] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search and publish the model with the lowest MAE on the last two weeks.

    Candidates are fitted concurrently and only once: the best tree count is taken from each one's
    error curve. Ties are broken by fewer leaves, then lower learning rate. The best model's
    hyperparameters are stored with its metrics. Returns the holdout scores of every candidate.
    """
    holdout = Holdout.of_recent(store.features.read())
    holdout = replace(holdout, test=checkpoint_reliably(holdout.test))

    def evaluate_candidate(settings: Boosting, model: Ensemble) -> _Candidate:
        best_iteration = (
            compute_error_curve(holdout.test, model).filter("is_best").first()
        )
        n_trees = best_iteration["n_trees"]
        truncated_model = Ensemble(model.trees[:n_trees])
        return _Candidate(
            replace(settings, trees=n_trees), truncated_model, best_iteration["mae"]
        )

    fitted = zip(grid, fit_candidates(holdout.training, grid))
    candidates = run_concurrently(
        store.spark, *[partial(evaluate_candidate, *fit) for fit in fitted]
    )
    best = min(
        candidates,
        key=lambda c: (c.mae, c.settings.max_leaves, c.settings.learning_rate),
    )
    (baseline_mae,) = holdout.test.agg(mean_absolute_error(holdout.baseline)).first()
    metrics = {"mae": best.mae, "baseline_mae": baseline_mae, **asdict(best.settings)}
    description = f"Best of {len(grid)} candidates: {best.settings}"
    store.models.publish(
        model_name, best.model, description, metrics, holdout.training.example()
    )

    def score_candidate(candidate: _Candidate) -> DataFrame:
        return holdout.test.select(
            lit(candidate.settings.max_leaves).alias("max_leaves"),
            lit(round(candidate.settings.learning_rate * 100)).alias("rate_percent"),
            *FEATURE_KEY,
            LABEL_COL,
            candidate.model.score().alias("score"),
            lit(candidate.settings.trees).alias("n_trees"),
            lit(candidate.mae).alias("mae"),
            lit(baseline_mae).alias("baseline_mae"),
            lit(candidate is best).alias("is_best"),
        )

    return reduce(DataFrame.unionByName, map(score_candidate, candidates))
