"""Column names and explicit schemas for all input datasets and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

LOCATION_COL = "pickup_location_id"
HOUR_COL = "pickup_hour"
LABEL_COL = "target"
PREDICTION_TIME_COL = "prediction_time"
PREDICTED_RIDES_COL = "predicted_rides"
WRITE_ID_COL = "write_id"

FEATURE_KEY = (LOCATION_COL, HOUR_COL)
PREDICTION_KEY = ("location_id", PREDICTION_TIME_COL)
MODEL_KEY = ("model_name", "model_version")

WINDOW_HOURS = 28


def lag_names(window_size: int = WINDOW_HOURS) -> tuple[str, ...]:
    """Return the lag column names for a window, oldest hour first."""
    return tuple(f"feature_{i}" for i in range(1, window_size + 1))


LAG_COLUMNS = lag_names()
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week")
# Order matters: saved trees reference input features by their index in this tuple.
INPUT_COLUMNS = (*LAG_COLUMNS, *CALENDAR_COLUMNS, LOCATION_COL)
FEATURE_VALUE_COLUMNS = (*LAG_COLUMNS, *CALENDAR_COLUMNS, LABEL_COL)

# Header columns of a raw trip CSV file.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
REQUIRED_TRIP_COLUMNS = ("started_at", "ended_at", "start_station_id")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def build_feature_schema(window_size: int = WINDOW_HOURS) -> StructType:
    """Build the schema of a feature table with ``window_size`` lag columns."""
    value_columns = dict.fromkeys(
        (*lag_names(window_size), *CALENDAR_COLUMNS, LABEL_COL), INT
    )
    return build_schema(
        pickup_location_id=LONG, pickup_hour=TIMESTAMP_NTZ, **value_columns
    )


TRIP_FILE_SCHEMA = build_schema(**dict.fromkeys(TRIP_COLUMNS, STRING))
TRIPS_SCHEMA = build_schema(TRIP_FILE_SCHEMA, archive_month=STRING)
TRIP_ARCHIVES_SCHEMA = build_schema(archive_name=STRING, zip_bytes=BinaryType())

CLEAN_TRIPS_SCHEMA = build_schema(
    ride_id=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_id=STRING,
    duration_us=LONG,
    pickup_location_id=LONG,
    pickup_hour=TIMESTAMP_NTZ,
)
REJECTED_TRIPS_SCHEMA = build_schema(
    archive_month=STRING,
    ride_id=STRING,
    started_at=STRING,
    ended_at=STRING,
    start_station_id=STRING,
    reason=STRING,
)

HOURLY_COUNTS_SCHEMA = build_schema(
    pickup_location_id=LONG, pickup_hour=TIMESTAMP_NTZ, rides=LONG
)
FEATURES_SCHEMA = build_feature_schema()
FEATURE_WRITES_SCHEMA = build_schema(FEATURES_SCHEMA, write_id=LONG)

PREDICTIONS_SCHEMA = build_schema(
    location_id=LONG, predicted_rides=LONG, prediction_time=TIMESTAMP_NTZ
)
PREDICTION_WRITES_SCHEMA = build_schema(PREDICTIONS_SCHEMA, write_id=LONG)

MODEL_REGISTRY_SCHEMA = build_schema(
    model_name=STRING,
    model_version=LONG,
    description=STRING,
    metrics=MapType(STRING, DOUBLE),
    input_schema=STRING,
    input_example=STRING,
)
TREE_NODE_SCHEMA = build_schema(
    input_index=INT,
    threshold=DOUBLE,
    left_child=INT,
    right_child=INT,
    leaf_value=DOUBLE,
    train_rows=LONG,
)
MODEL_TREES_SCHEMA = build_schema(
    model_name=STRING,
    model_version=LONG,
    tree_index=LONG,
    nodes=ArrayType(TREE_NODE_SCHEMA),
)
