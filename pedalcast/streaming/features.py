"""Streaming jobs over incoming feature writes. The highest ``write_id`` per key always wins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.functions.serving import ride_count
from pedalcast.models.boosting import Boosting
from pedalcast.models.ensemble import DEMAND_MODEL, Ensemble
from pedalcast.operators.ranking import top_n_per_group, get_latest_per_location
from pedalcast.plans.ingest import apply_pending_writes
from pedalcast.plans.training import run_training
from pedalcast.runtime import run_concurrently, create_local_df
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    DOUBLE,
    FEATURE_KEY,
    HOUR_COL,
    LOCATION_COL,
    LONG,
    WRITE_ID_COL,
    build_schema,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken, TableSpec
from pedalcast.streaming.runner import start_foreach_batch

ONLINE_FEATURES = TableSpec(
    "online_features", schemas.FEATURE_WRITES_SCHEMA, (LOCATION_COL,)
)
SCORES = TableSpec(
    "scores",
    build_schema(
        location_id=LONG,
        pickup_hour=TIMESTAMP_NTZ,
        write_id=LONG,
        score=DOUBLE,
        predicted_rides=LONG,
    ),
    ("location_id", HOUR_COL),
    event_time=HOUR_COL,
)
LIVE_SCORES = TableSpec(
    "live_scores",
    build_schema(SCORES.schema, model_version=LONG),
    SCORES.key,
    event_time=HOUR_COL,
)
# Single-row count of complete feature rows received since the stream last published a model.
UNTRAINED_ROWS = TableSpec("untrained_rows", build_schema(n_rows=LONG))


def start_online_features(
    store: Store, writes_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert feature writes and keep the latest row per location in ``online_features``.

    A late write for an earlier hour updates the feature table but does not replace the latest row.
    Writes with a null key go to the feature table's quarantine.
    """
    feature_table = store.features.create()
    online_table = store.table(ONLINE_FEATURES)
    if not online_table.exists():
        online_table.replace(
            get_latest_per_location(feature_table.read(write_ids=True))
        )

    def process_batch(batch_df: DataFrame, _: IdempotencyToken) -> None:
        candidates_df = online_table.read().unionByName(
            batch_df.dropna(subset=FEATURE_KEY)
        )
        latest_df = top_n_per_group(
            candidates_df, [LOCATION_COL], [desc(HOUR_COL), desc(WRITE_ID_COL)]
        )
        run_concurrently(
            store.spark,
            lambda: apply_pending_writes(feature_table, batch_df),
            lambda: online_table.replace(latest_df),
        )

    return start_foreach_batch(
        writes_df, store, ONLINE_FEATURES.name, trigger_interval, process_batch
    )


def score_feature_writes(writes_df: DataFrame, model: Ensemble) -> DataFrame:
    """Score writes with a non-null key. Rows missing an input feature get a null score, never 0."""
    key_columns = [col(LOCATION_COL).alias("location_id"), HOUR_COL]
    return (
        writes_df.dropna(subset=FEATURE_KEY)
        .select(*key_columns, WRITE_ID_COL, model.score().alias("score"))
        .withColumn("predicted_rides", ride_count(col("score")))
    )


def start_scoring(
    store: Store,
    writes_df: DataFrame,
    model: Ensemble,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score incoming writes into ``scores``. A corrected feature row replaces its earlier score."""
    scores_table = store.table(SCORES).create()
    scored_df = score_feature_writes(writes_df, model)
    return start_foreach_batch(
        scored_df,
        store,
        SCORES.name,
        trigger_interval,
        lambda df, _: scores_table.apply_writes(df),
    )


def start_model_refresh(
    store: Store,
    writes_df: DataFrame,
    retrain_threshold: int,
    model_name: str = DEMAND_MODEL,
    hyperparams: Boosting = Boosting(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Store and score incoming feature rows, retraining after every ``retrain_threshold`` rows.

    Rows without nulls count toward the threshold, including corrections, starting with the batch
    after the last retraining. Each new version is trained on the full feature table, published and
    promoted to serving. It is used from the batch that triggered it onwards; ``live_scores``
    records which version scored each row. A batch replayed on restart reuses the version it
    already published instead of publishing a duplicate.
    """
    feature_table = store.features.create()
    scores_table = store.table(LIVE_SCORES).create()
    counter_table = store.table(UNTRAINED_ROWS).create()
    registry = store.models

    def retrain(run_id: str) -> int:
        # Cache the table: training reads it several times, and each read would repeat the merge.
        features_df = feature_table.read().persist()
        try:
            return run_training(store, model_name, hyperparams, run_id).version
        finally:
            features_df.unpersist()

    def retrain_if_due(batch_df: DataFrame, token: IdempotencyToken) -> None:
        (n_previous_rows,) = counter_table.read().first() or [0]
        n_rows = (
            n_previous_rows + batch_df.dropna().select(WRITE_ID_COL).distinct().count()
        )
        if n_rows >= retrain_threshold:
            run_id = f"{token.source} batch {token.number}"
            version = registry.published_by(model_name, run_id)
            if version is None:
                version = retrain(run_id)
            registry.serve(model_name, version)
            n_rows = 0
        counter_df = create_local_df(
            store.spark, [{"n_rows": n_rows}], UNTRAINED_ROWS.schema
        )
        counter_table.replace(counter_df, receipt=token)

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        apply_pending_writes(feature_table, batch_df)
        if not counter_table.holds(token):
            retrain_if_due(batch_df, token)
        version = registry.serving_version(model_name)
        scored_df = score_feature_writes(batch_df, registry.load(model_name, version))
        scores_table.apply_writes(
            scored_df.withColumn("model_version", lit(version).cast("long"))
        )

    return start_foreach_batch(
        writes_df, store, LIVE_SCORES.name, trigger_interval, process_batch
    )
