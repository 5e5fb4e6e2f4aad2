"""The RET regressor: train on the labelled set, validate on the held-out month, score.

The model is a Spark ML pipeline (missing-value fill, vector assembly, a
random forest) saved to the shared folder, so scoring jobs load the exact
fitted model.  All trees of the forest grow together, one distributed pass
per depth level, so the fit costs a handful of jobs rather than one pass per
boosting round.  Missing features are filled with training means only;
the held-out month never feeds the fit.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.operators.stats import EPSILON, cap_by_group_quantile
from fleetcast.operators.trees import predict_with_trees
from fleetcast.plans.modelling_sets import MODEL_FEATURES, SLOT_KEYS, build_oot_set, build_scoring_set, build_training_set
from fleetcast.plans.runs import SCORING_AS_OF
from fleetcast.session import cut_lineage, shared_dir
from fleetcast.sources import read_table, stage_table

LABEL = "ret_avg"
PREDICTION = "predicted_ret"
SEED = 20240601
TRAINING_PARTITIONS = 64

# Predictions are capped at the city's 0.999 quantile and floored at 5 minutes.
CAP_QUANTILE = 0.999
RET_FLOOR = 5.0


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir`` is saved; one model per input folder."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, "models", "ret_model", source)


def fit_ret_model(train: DataFrame, features=MODEL_FEATURES) -> PipelineModel:
    """Fit the pipeline on rows with a label.

    Training means of the features (one aggregate row) become the fill
    values of the saved pipeline, so scoring applies the same fill.
    """
    # the forest's bootstrap follows partitions and row order: hashing and
    # sorting by the slot key fixes both, so the same rows give the same model
    keys = [c for c in ("zone_code", "city", "order_month", "hour_of_day", "week_of_day") if c in train.columns]
    rows = train.where(F.col(LABEL).isNotNull()).repartition(TRAINING_PARTITIONS, *keys).sortWithinPartitions(*keys)
    means = rows.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    fills = ", ".join(
        f"coalesce(`{c}`, CAST({float(means[c]) if means[c] is not None else 0.0!r} AS DOUBLE)) AS `{c}__filled`"
        for c in features
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"),
            VectorAssembler(inputCols=[f"{c}__filled" for c in features], outputCol="_features"),
            RandomForestRegressor(
                featuresCol="_features",
                labelCol=LABEL,
                predictionCol=PREDICTION,
                numTrees=40,
                maxDepth=6,
                minInstancesPerNode=5,
                seed=SEED,
            ),
        ]
    )
    return pipeline.fit(rows)


def predict(model: PipelineModel, rows: DataFrame, keep) -> DataFrame:
    return model.transform(rows).select(*keep, PREDICTION)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training set, written once and read back.

    The fit passes over its input several times; reading a written table
    keeps each pass to a scan instead of a replay of the feature plans.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    return cut_lineage(build_training_set(deliveries, read_table(spark, data_dir, "zone_hourly")))


def _held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = read_table(spark, data_dir, "deliveries")
    return build_oot_set(deliveries, read_table(spark, data_dir, "zone_hourly"))


def _train_and_save(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    train = _training_rows(spark, data_dir)
    model = fit_ret_model(train)
    model.write().overwrite().save(model_path(spark, data_dir))
    return model, train


def ret_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, write its held-out metrics, return held-out predictions."""
    model, train = _train_and_save(spark, data_dir)
    held_out = _held_out_rows(spark, data_dir)
    predictions = stage_table(predict(model, held_out, [*SLOT_KEYS, LABEL]), "ret_model_oot_predictions", source=data_dir)
    stage_table(held_out_metrics(_labelled(predictions), train), "ret_model_oot_metrics", source=data_dir)
    return predictions


def _labelled(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col(LABEL).isNotNull() & F.col(PREDICTION).isNotNull())


def load_or_train(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model; one is trained only where none was saved."""
    return _saved_model(spark, data_dir) or _train_and_save(spark, data_dir)[0]


def _saved_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    path = model_path(spark, data_dir)
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return PipelineModel.load(path)


def model_nodes(spark: SparkSession, path: str, features=MODEL_FEATURES) -> DataFrame:
    """Nodes of a saved model's trees, as ``operators.trees`` defines them.

    Leaves carry their tree's share of the forest's mean.  A missing value goes where
    the training mean, which fills it, would.
    """
    fill, _, forest = PipelineModel.load(path).stages
    nothing = spark.range(1).select(*(F.lit(None).cast("double").alias(name) for name in features))
    means = fill.transform(nothing).first()
    filled = F.array(*(F.lit(means[f"{name}__filled"]) for name in features))
    node, names = F.col("nodeData"), F.array(*(F.lit(name) for name in features))
    inner = node["leftChild"] >= 0
    split = node["split"]["featureIndex"]
    threshold = F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0))
    return spark.read.parquet(f"{path}/stages/*_{forest.uid}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("node"),
        F.when(inner, F.get(names, split)).alias("feature"), F.when(inner, threshold).alias("threshold"),
        F.when(inner, F.get(filled, split) <= threshold).alias("null_left"),
        F.when(inner, node["leftChild"]).alias("left_node"), F.when(inner, node["rightChild"]).alias("right_node"),
        F.when(~inner, node["prediction"] / forest.getNumTrees).alias("value"),
    )


def ret_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved model as a table of tree nodes, checked on the slots to score.

    A table of the same form from a model trained elsewhere can score in its place
    (``operators.trees.predict_with_trees``).
    """
    model = load_or_train(spark, data_dir)
    nodes = stage_table(model_nodes(spark, model_path(spark, data_dir)), "ret_model_trees", source=data_dir)
    slots = build_scoring_set(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "zone_hourly"))
    scored = predict_with_trees(predict(model, slots, slots.columns), nodes, "by_nodes")
    apart = scored.where(~F.coalesce(F.abs(F.col("by_nodes") - F.col(PREDICTION)) <= 1e-9 * F.abs(F.col(PREDICTION)), F.lit(False)))
    if not apart.isEmpty():
        raise ValueError("the node table predicts other values than the saved model")
    return nodes


def cap_predictions(scored: DataFrame) -> DataFrame:
    return cap_by_group_quantile(scored, PREDICTION, ["city"], CAP_QUANTILE, RET_FLOOR, "capped_ret")


def score_slots(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """Predicted and capped RET of the slots open before ``as_of``, from features of its month.

    Predictions are written once: the cap, and every later step that reads the slots
    again, would replay the feature plans.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    zone_hourly = read_table(spark, data_dir, "zone_hourly")
    model = load_or_train(spark, data_dir)
    scored = cut_lineage(predict(model, build_scoring_set(deliveries, zone_hourly, as_of), list(SLOT_KEYS)))
    return cap_predictions(scored)


def ret_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring set with the saved model and cap per city."""
    return score_slots(spark, data_dir).select(*SLOT_KEYS, PREDICTION, "capped_ret")


def ret_model_oot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE, MAPE, RMSE and R^2 of the model, with the mean-predictor MAE."""
    train = _training_rows(spark, data_dir)
    model = _saved_model(spark, data_dir) or fit_ret_model(train)
    # written once, as the metrics read the predictions twice
    predictions = cut_lineage(predict(model, _held_out_rows(spark, data_dir), [*SLOT_KEYS, LABEL]))
    return held_out_metrics(_labelled(predictions), train)


def held_out_metrics(rows: DataFrame, train: DataFrame) -> DataFrame:
    """One row of error metrics of ``predicted_ret`` against ``ret_avg``."""
    train_mean = train.where(F.col(LABEL).isNotNull()).agg(F.avg(LABEL).alias("_m"))
    y, p = F.col(LABEL), F.col(PREDICTION)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(EPSILON))).alias("mape"),
        F.sqrt(F.avg((y - p) ** 2)).alias("rmse"),
        F.sum((y - p) ** 2).alias("_sse"),
        F.avg(y).alias("_my"),
        (F.min(y) == F.max(y)).alias("_flat"),
    )
    # one-row frames, broadcast beside the rows on a constant key
    stats = stats.withColumn("_k", F.lit(1))
    spread = rows.withColumn("_k", F.lit(1)).join(F.broadcast(stats.select("_k", "_my")), "_k").join(
        F.broadcast(train_mean.withColumn("_k", F.lit(1))), "_k"
    ).groupBy("_k").agg(
        F.sum((y - F.col("_my")) ** 2).alias("_sst"),
        F.avg(F.abs(y - F.col("_m"))).alias("baseline_mae"),
    )
    out = stats.join(spread, "_k", "left")
    r2 = F.when(F.col("_flat"), F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)).otherwise(
        1.0 - F.col("_sse") / F.col("_sst")
    )
    return out.select("n_rows", "mae", "mape", "rmse", r2.alias("r2"), "baseline_mae")


def ret_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 25 inputs in the trained forest, highest first.

    Reads the saved model, or fits one without saving it; the forest's
    importances (one number per input, normalised to sum to 1) become a
    25-row table for model sign-off.
    """
    model = _saved_model(spark, data_dir) or fit_ret_model(_training_rows(spark, data_dir))
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(zip(MODEL_FEATURES, importances))]
    df = spark.createDataFrame(rows, "position int, feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("position")))
    return df.withColumn("importance_rank", rank)
