"""Models of flight outcomes from the schedule alone, trained and evaluated on Spark ML.

Features describe only the scheduled flight: its distance, scheduled departure
and arrival slots, both airports (location, how many scheduled departures they
carry, their country), the route's frequency, and the aircraft (manufacturer,
model, capacity).  Operated-flight columns never enter the features.

Every operated flight of one scheduled flight shares its features, so facts are
aggregated per flight before training: a classifier trains on two weighted rows
per flight (on-time and late counts), a regressor on the per-flight mean
weighted by the row count.  Both are exact for their losses (log-loss, squared
error) and shrink the training set from fact rows to scheduled flights.
Evaluation is exact over fact rows too: AUC from per-score class counts (ties
count half), RMSE from per-flight sums of the target and its square.

The split is by flight: rows whose ``flight_key % 5 == 0`` are held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.flight import is_on_time
from contrail.operators.joins import broadcast_if_small
from contrail.operators.rollups import one_row_per_key
from contrail.plans.flight_reports import attach
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables

NUMERIC = [
    "distance_d", "dep_hour", "arr_hour", "dep_lat", "dep_lon", "arr_lat", "arr_lon",
    "dep_departures", "arr_departures", "route_flights", "capacity_d",
]
CATEGORICAL = ["manufacturer", "aircraft_model", "dep_country", "arr_country"]
SEED = 7


def is_test(key: str = "flight_key") -> Column:
    return F.pmod(F.col(key), F.lit(5)) == 0


def flight_features(dim_flight: DataFrame, dim_airport: DataFrame, dim_aircraft: DataFrame,
                    dim_time: DataFrame) -> DataFrame:
    """One row per dim_flight row: flight_key and the schedule-only features."""
    f = dim_flight.select("flight_key", "departure_airport_key", "arrival_airport_key",
                          "scheduled_departure_time_key", "scheduled_arrival_time_key", "aircraft_key",
                          F.col("distance").cast("double").alias("distance_d"))
    departures = dim_flight.groupBy(F.col("departure_airport_key").alias("ap")).agg(
        F.count(F.lit(1)).cast("double").alias("departures"))
    routes = dim_flight.groupBy("departure_airport_key", "arrival_airport_key").agg(
        F.count(F.lit(1)).cast("double").alias("route_flights"))
    f = f.join(broadcast_if_small(routes), ["departure_airport_key", "arrival_airport_key"], "left")
    f = attach(f, departures, "departure_airport_key", "ap", {"departures": "dep_departures"}, "left")
    f = attach(f, departures, "arrival_airport_key", "ap", {"departures": "arr_departures"}, "left")
    airports = one_row_per_key(dim_airport.select("airport_key", "latitude", "longitude", "country"), "airport_key")
    f = attach(f, airports, "departure_airport_key", "airport_key",
               {"latitude": "dep_lat", "longitude": "dep_lon", "country": "dep_country"}, "left")
    f = attach(f, airports, "arrival_airport_key", "airport_key",
               {"latitude": "arr_lat", "longitude": "arr_lon", "country": "arr_country"}, "left")
    slots = one_row_per_key(dim_time.select("time_key", "hour"), "time_key")
    f = attach(f, slots, "scheduled_departure_time_key", "time_key", {"hour": "dep_hour"}, "left")
    f = attach(f, slots, "scheduled_arrival_time_key", "time_key", {"hour": "arr_hour"}, "left")
    aircraft = one_row_per_key(dim_aircraft, "aircraft_key")
    f = attach(f, aircraft, "aircraft_key", "aircraft_key",
               {"manufacturer": "manufacturer", "aircraft_model": "aircraft_model", "capacity": "capacity"}, "left")
    out = f.select(
        "flight_key",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC if c != "capacity_d"],
        F.coalesce(F.col("capacity").cast("double"), F.lit(-1.0)).alias("capacity_d"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL],
    )
    return out


# Few-valued text features are split on as categories; the others enter as frequency ranks.
SMALL_CATEGORICAL = ["manufacturer"]


def _feature_stages() -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    ranked = [c for c in CATEGORICAL if c not in SMALL_CATEGORICAL]
    as_rank = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"{c}_ix + 0.0 AS {c}_rank" for c in ranked) + " FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_ix" for c in SMALL_CATEGORICAL] + [f"{c}_rank" for c in ranked],
        outputCol="features", handleInvalid="keep")
    return indexers + [as_rank, assembler]


def _per_flight(fact_flight: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return fact_flight.where(F.col("flight_key").isNotNull()).groupBy("flight_key").agg(
        *[m.alias(n) for n, m in measures.items()])


def _with_features(per_flight: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join on flight_key; a repeated dim_flight key multiplies, as for each fact row."""
    feats = broadcast_if_small(features.withColumnRenamed("flight_key", "f_key"))
    return per_flight.join(feats, per_flight["flight_key"] == feats["f_key"]).drop("f_key")


def _label_rows(joined: DataFrame) -> DataFrame:
    """Two weighted rows per joined flight row: label 1 with the positives, label 0 with the rest."""
    pos = joined.where(F.col("pos") > 0).withColumn("label", F.lit(1.0)).withColumn("weight", F.col("pos").cast("double"))
    neg = joined.where(F.col("neg") > 0).withColumn("label", F.lit(0.0)).withColumn("weight", F.col("neg").cast("double"))
    return pos.unionByName(neg)


def exact_auc(scored: DataFrame) -> float:
    """AUC of ``probability`` over weighted label rows (ties count half), without down-sampling."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score_vec", labelCol="label", weightCol="weight",
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def _classifier(label_rows: DataFrame, max_iter: int = 20) -> PipelineModel:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, maxDepth=5,
                        maxBins=64, seed=SEED, stepSize=0.1)
    return Pipeline(stages=_feature_stages() + [gbt]).fit(label_rows)


def _binary_model(store: TableStore, model_dir: str, name: str, joined: DataFrame) -> tuple[DataFrame, PipelineModel]:
    train = store.replace(f"models.{name}_train", _label_rows(joined.where(~is_test())))
    model = _classifier(train)
    model.write().save(f"{model_dir}/{name}")
    test = _label_rows(joined.where(is_test()))
    scored = model.transform(test).select("flight_key", "label", "weight", F.col("probability").alias("score_vec"))
    stored = store.replace(f"models.{name}_test_scores", scored.select(
        "flight_key", "label", "weight", vector_to_array(F.col("score_vec"))[1].alias("score")))
    return stored, model


def _auc_of(stored_scores: DataFrame) -> float:
    vec = stored_scores.select("label", "weight", array_to_vector(F.array(1 - F.col("score"), F.col("score")))
                               .alias("score_vec"))
    return exact_auc(vec)


def on_time_classifier(store: TableStore, model_dir: str, t: StarTables) -> DataFrame:
    per = _per_flight(t.fact_flight, {
        "pos": F.count(F.when(is_on_time(), F.lit(1))),
        "neg": F.count(F.when(~is_on_time(), F.lit(1))),
    })
    joined = _with_features(per, flight_features(t.dim_flight, t.dim_airport, t.dim_aircraft, t.dim_time))
    scores, _ = _binary_model(store, model_dir, "on_time", joined)
    counts = joined.agg(F.sum(F.when(~is_test(), F.col("pos") + F.col("neg"))).alias("train"),
                        F.sum(F.when(is_test(), F.col("pos") + F.col("neg"))).alias("test")).first()
    spark = t.spark
    return spark.createDataFrame([(int(counts["train"] or 0), int(counts["test"] or 0), float(_auc_of(scores)))],
                                 "train_rows bigint, test_rows bigint, auc double")


def cancellation_risk_model(store: TableStore, model_dir: str, t: StarTables) -> DataFrame:
    cancelled = F.coalesce(F.col("is_cancelled"), F.lit(False))
    per = _per_flight(t.fact_flight, {
        "pos": F.count(F.when(cancelled, F.lit(1))),
        "neg": F.count(F.when(~cancelled, F.lit(1))),
    })
    joined = _with_features(per, flight_features(t.dim_flight, t.dim_airport, t.dim_aircraft, t.dim_time))
    scores, _ = _binary_model(store, model_dir, "cancellation", joined)
    counts = joined.agg(F.sum(F.when(~is_test(), F.col("pos") + F.col("neg"))).alias("train"),
                        F.sum(F.when(is_test(), F.col("pos") + F.col("neg"))).alias("test"),
                        F.sum(F.when(is_test(), F.col("pos"))).alias("test_pos")).first()
    return t.spark.createDataFrame(
        [(int(counts["train"] or 0), int(counts["test"] or 0), int(counts["test_pos"] or 0), float(_auc_of(scores)))],
        "train_rows bigint, test_rows bigint, test_cancelled bigint, auc double")


def departure_delay_regression(store: TableStore, model_dir: str, t: StarTables) -> DataFrame:
    facts = t.fact_flight.where(F.col("departure_delay").isNotNull())
    per = _per_flight(facts, {
        "n": F.count(F.lit(1)),
        "y_sum": F.sum(F.col("departure_delay").cast("double")),
        "y_sq": F.sum(F.col("departure_delay").cast("double") ** 2),
    })
    joined = _with_features(per, flight_features(t.dim_flight, t.dim_airport, t.dim_aircraft, t.dim_time))
    train = store.replace("models.delay_train", joined.where(~is_test()).select(
        "*", (F.col("y_sum") / F.col("n")).alias("label"), F.col("n").cast("double").alias("weight")))
    gbt = GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", maxIter=20, maxDepth=5,
                       maxBins=64, seed=SEED, stepSize=0.1)
    model = Pipeline(stages=_feature_stages() + [gbt]).fit(train)
    model.write().save(f"{model_dir}/departure_delay")
    test = joined.where(is_test())
    pred = model.transform(test).select("n", "y_sum", "y_sq", "prediction")
    train_mean = train.agg((F.sum("y_sum") / F.sum("n")).alias("m")).first()["m"]
    stats = pred.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("y_sq") - 2 * F.col("prediction") * F.col("y_sum") + F.col("n") * F.col("prediction") ** 2)
        .alias("sse"),
        F.sum(F.col("y_sq") - 2 * F.lit(train_mean) * F.col("y_sum") + F.col("n") * F.lit(train_mean) ** 2)
        .alias("sse0"),
    ).first()
    n_train = train.agg(F.sum("n")).first()[0] or 0
    n_test = int(stats["n"] or 0)
    rmse = (stats["sse"] / n_test) ** 0.5 if n_test else None
    base = (stats["sse0"] / n_test) ** 0.5 if n_test else None
    return t.spark.createDataFrame([(int(n_train), n_test, rmse, base)],
                                   "train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")


# ---------------------------------------------------------------- runners over a table folder

def _setup(spark: SparkSession, label: str, folder: str):
    root = fresh_run_root(spark, label)
    return TableStore(spark, root), f"{root}/models", StarTables(spark, folder)


def run_on_time_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_classifier(*_setup(spark, "on_time_classifier", folder))


def run_cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_risk_model(*_setup(spark, "cancellation_risk_model", folder))


def run_departure_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    return departure_delay_regression(*_setup(spark, "departure_delay_regression", folder))
