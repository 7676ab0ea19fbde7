"""Predict an application's rejection probability from its sourcing channel and job.

The model uses no candidate features. It is meant for evaluating sourcing channels, not people.
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
)

from hireloom.entities import APPLICATION, JOB, MERGE_KEY
from hireloom.functions.text import normalize_text
from hireloom.functions.times import parse_timestamp, utc_now
from hireloom.operators.joins import lookup
from hireloom.reports.lookups import read_lookup, is_rejected
from hireloom.session import with_session_settings
from hireloom.storage.files import Location
from hireloom.storage.scratch import materialize
from hireloom.storage.table import MissingTableError
from hireloom.storage.warehouse import Warehouse, open_warehouse

TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Hash buckets per distinct feature, enough to keep collisions rare.
_BUCKETS_PER_FEATURE = 16
_MIN_BUCKETS = 4096
# The weights are sent to every task, so cap them at 16 MB at the cost of more hash collisions.
_MAX_BUCKETS = 1 << 21
# Each iteration runs a Spark job, so keep tasks large enough to justify their overhead.
_EXAMPLES_PER_TASK = 200_000
# Training stops only when the convergence tolerance is reached.
_UNLIMITED_ITERATIONS = 2**31 - 1
# Precision of the Gaussian prior (L2 penalty) on each weight, which shrinks rare features.
_PRIOR_PRECISION = 4.0
_SUCCESS_MARKER = ".complete"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_JOB_KEYS = ("department_id", "location_id", "role_id")


def build_application_features(warehouse: Warehouse) -> DataFrame:
    """Return each application's key, ``created`` time, ``rejected`` label and ``traits`` features.

    Applications without a valid creation timestamp are dropped.
    """
    title_words = regexp_extract_all(lower("title"), lit(_WORD_PATTERN), 0)
    job_key_features = array(
        *(_build_feature(column, "source", column) for column in _JOB_KEYS)
    )
    jobs = read_lookup(warehouse, JOB, "title", *_JOB_KEYS).select(
        "source",
        col("id").alias("job_id"),
        array_union(job_key_features, coalesce(title_words, array())).alias(
            "job_traits"
        ),
    )
    columns = ("created_at", "rejected_at", "referring_site", "job_id")
    channel_features = array(
        _build_feature("source", "source"),
        _build_feature("site", normalize_text("referring_site")),
    )
    features_df = lookup(
        warehouse.current(APPLICATION, *columns), jobs, ["source", "job_id"]
    ).select(
        *MERGE_KEY,
        parse_timestamp("created_at").alias("created"),
        is_rejected().alias("rejected"),
        concat(channel_features, coalesce("job_traits", array())).alias("traits"),
    )
    return features_df.where("created IS NOT NULL")


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on hashed features.

    One featureless pseudo-example per class applies Laplace smoothing to the base rate. This keeps
    the fit finite when all examples have the same label.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(array() AS array<string>) AS traits", "double(id) AS label"
    )
    training_df = examples.selectExpr(
        "traits", "double(rejected) AS label"
    ).unionByName(pseudo_examples)
    num_examples, num_features = (
        training_df.select(posexplode_outer("traits"))
        .agg(expr("count_if(ifnull(pos, 0) = 0)"), approx_count_distinct("col"))
        .first()
    )
    num_buckets = max(
        _MIN_BUCKETS, 1 << (num_features * _BUCKETS_PER_FEATURE).bit_length()
    )
    num_buckets = min(num_buckets, _MAX_BUCKETS)
    regression = LogisticRegression(
        family="binomial",
        maxIter=_UNLIMITED_ITERATIONS,
        tol=1e-4,
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
    )
    # Use a separate session: the model is serialized to tasks along with its session, which fails
    # once that session has observed metrics on a merge.
    isolated_df = with_session_settings(training_df, {})
    return regression.fit(
        _hash_features(
            isolated_df.coalesce(ceil(num_examples / _EXAMPLES_PER_TASK)), num_buckets
        )
    )


def score(model: LogisticRegressionModel, applications: DataFrame) -> DataFrame:
    """Add the predicted rejection ``probability`` to each featurized application."""
    scored = model.transform(_hash_features(applications, model.numFeatures))
    probability = vector_to_array("probability")[1]
    return scored.select(*applications.columns, probability.alias("probability"))


def save_model(warehouse: Warehouse, model: LogisticRegressionModel) -> None:
    """Save the model as a new timestamped version, keeping earlier versions."""
    path = f"{_models_path(warehouse)}/{utc_now():%Y%m%dT%H%M%S%f}"
    model.save(path)
    Location(warehouse.spark, path + _SUCCESS_MARKER).publish_text("")


def load_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the latest model version that has a success marker."""
    marker_name = Location(warehouse.spark, _models_path(warehouse)).last_name(
        f"*{_SUCCESS_MARKER}"
    )
    if marker_name is None:
        raise MissingTableError(f"No model is stored in {_models_path(warehouse)}")
    return LogisticRegressionModel.load(
        f"{_models_path(warehouse)}/{marker_name.removesuffix(_SUCCESS_MARKER)}"
    )


def rejection_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the applications created before ``as_of``, save the model, and score the rest."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    applications = materialize(build_application_features(warehouse))
    is_before_cutoff = col("created") < as_of
    model = train(applications.where(is_before_cutoff))
    save_model(warehouse, model)
    return score(model, applications.where(~is_before_cutoff)).select(
        *MERGE_KEY, "rejected", "probability"
    )


def _build_feature(name: str, *values: Column | str) -> Column:
    return concat_ws(":", lit(f"{name}="), *values)


def _hash_features(df: DataFrame, num_buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets
    ).transform(df)


def _models_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/models/rejection"
