"""Model datasets, hold-out splits, preprocessing and MLlib models.

Preprocessing is fitted on training rows only: numeric NULLs take the
training median, numeric features are divided by their training population
standard deviation (1 when it is 0, no centring), and vehicle_type is
one-hot encoded from training values with unseen values all zero. It is saved
with its model as one pipeline, in a snapshot tied to the tables it learnt from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.operators.forest import grow_forest
from dishpatch.operators.quantile import exact_medians
from dishpatch.operators.split import holdout
from dishpatch.plans import views as V
from dishpatch.sources.storage import Snapshot, work_root
from dishpatch.sources.tables import Tables

SEED = 42
ROWS_PER_PART = 100_000
LEAST_PARTS = 16
MAX_DEPTH = 10
#: A forest's rows lie in few large parts, as it works on whole parts at once.
FOREST_ROWS_PER_PART = 400_000
SEGMENT_STARTS = 8
NUMERIC = list(V.DELIVERY_NUMERIC_FEATURES)
CATEGORICAL = "vehicle_type"
SEGMENT_FEATURES = ("revenue", "orders_count", "avg_rating", "avg_delivery_minutes",
                    "fail_rate", "reorder_rate", "menu_items_count")


# --- datasets and splits ----------------------------------------------------

def churn_dataset(t: Tables) -> DataFrame:
    """Customers with order count, mean order value (NULL as 0) and the
    inactive label (at most one order). The label is a function of a
    feature, as in the original notebook."""
    s = V.customer_order_summary(t)
    return s.select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("avg_order_value", F.lit(0)).cast("decimal(14,6)").alias("avg_order_value"),
        (F.coalesce("total_orders", F.lit(0)) <= 1).cast("int").alias("inactive"))


def churn_holdout_split(t: Tables, fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    d = churn_dataset(t)
    return holdout(d, "customer_id", fraction, seed, stratify="inactive") \
        .select("customer_id", "inactive", "is_test")


def delivery_rows(t: Tables, as_of=None, zero_fill: bool = True) -> DataFrame:
    """The delivery dataset for the models; numeric NULLs as 0 by default
    (so unfinished deliveries train as 0 minutes, as the notebook did)."""
    d = V.delivery_performance(t, as_of)
    if zero_fill:
        numeric = [f.name for f in d.schema.fields if f.dataType.typeName() != "string"]
        d = d.fillna(0, subset=numeric)
    return d


def fill_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as numbers, with 0 for nulls and for text that is not a finite number.

    Text becomes double; columns that are numbers already keep their type.
    """
    text = {c: F.col(c).try_cast("double") for c in columns if rows.schema[c].dataType.typeName() == "string"}
    finite = {c: F.when(F.abs(n) < float("inf"), n) for c, n in text.items()}
    return rows.withColumns(finite).fillna(0, subset=[*columns])


def delivery_holdout_splits(t: Tables, as_of=None, fraction: float = 0.2,
                            seed: int = SEED) -> DataFrame:
    d = delivery_rows(t, as_of).select("delivery_id", "failed_flag")
    d = holdout(d, "delivery_id", fraction, seed, name="in_time_test")
    d = holdout(d, "delivery_id", fraction, seed, stratify="failed_flag", name="in_failure_test")
    return d.select("delivery_id", "failed_flag", "in_time_test", "in_failure_test")


def delivery_feature_statistics(t: Tables, as_of=None) -> DataFrame:
    """Median, population deviation and most frequent value per feature."""
    d = delivery_rows(t, as_of)
    med = exact_medians(d, NUMERIC)
    sd_row = d.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in NUMERIC]).first()
    spark = t.spark
    sd = spark.createDataFrame([(c, sd_row[c]) for c in NUMERIC], "feature string, stddev_pop double")
    numeric = (sd.join(med, "feature", "left")
               .select("feature", "median", "stddev_pop", F.lit(None).cast("string").alias("most_frequent")))
    return numeric.unionByName(most_frequent(d).select(
        F.lit(CATEGORICAL).alias("feature"), F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("stddev_pop"), "most_frequent"))


def most_frequent(d: DataFrame) -> DataFrame:
    """The vehicle type of most rows, ties to the smaller one."""
    return (d.filter(F.col(CATEGORICAL).isNotNull()).groupBy(CATEGORICAL).count()
            .orderBy(F.desc("count"), F.asc(CATEGORICAL)).limit(1)
            .select(F.col(CATEGORICAL).alias("most_frequent")))


# --- preprocessing ----------------------------------------------------------

def preprocessing(train: DataFrame) -> list:
    """Pipeline stages for the delivery features, with statistics of the training rows."""
    medians = {r.feature: r.median for r in exact_medians(train, NUMERIC).collect()}
    scales = train.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in NUMERIC]).first()
    filled = [f"coalesce(double({c}), {float(medians.get(c) or 0)!r}D) / {float(scales[c] or 1)!r}D AS _n_{c}"
              for c in NUMERIC]
    mode = most_frequent(train).first()
    value = f"coalesce({CATEGORICAL}, '{mode.most_frequent}')" if mode else CATEGORICAL
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(filled)}, {value} AS _cat FROM __THIS__"),
        StringIndexer(inputCol="_cat", outputCol="_cat_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="_cat_idx", outputCol="_cat_vec", dropLast=True),
        VectorAssembler(inputCols=[*[f"_n_{c}" for c in NUMERIC], "_cat_vec"], outputCol="features"),
    ]


# --- metrics ----------------------------------------------------------------

def classification_report(pred: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the
    macro and weighted means (0 where a ratio divides by zero)."""
    conf = {(r[0], r[1]): r[2] for r in
            pred.groupBy(label, prediction).count().collect()}
    classes = sorted({k[0] for k in conf} | {k[1] for k in conf})
    total = sum(conf.values())
    rows = []

    def div(a, b):
        return a / b if b else 0.0

    for c in classes:
        tp = conf.get((c, c), 0)
        support = sum(v for (a, _), v in conf.items() if a == c)
        predicted = sum(v for (_, b), v in conf.items() if b == c)
        p, r = div(tp, predicted), div(tp, support)
        rows.append((str(c), p, r, div(2 * p * r, p + r), support))
    acc = div(sum(conf.get((c, c), 0) for c in classes), total)
    k = len(rows) or 1
    macro = tuple(sum(x[i] for x in rows) / k for i in (1, 2, 3))
    weighted = tuple(div(sum(x[i] * x[4] for x in rows), total) for i in (1, 2, 3))
    rows += [("accuracy", acc, acc, acc, total), ("macro avg", *macro, total),
             ("weighted avg", *weighted, total)]
    return pred.sparkSession.createDataFrame(
        rows, "class string, precision double, recall double, f1 double, support long")


def regression_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Mean absolute error and R squared."""
    m = pred.agg(F.avg(F.col(label).cast("double")).alias("mean")).first()["mean"]
    return pred.agg(
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
        (1 - F.sum((F.col(label) - F.col(prediction)) ** 2)
         / F.sum((F.col(label) - F.lit(m)) ** 2)).alias("r2"))


# --- models -----------------------------------------------------------------

class Trained:
    """A fitted model with its scored test rows and its report."""

    def __init__(self, scored: DataFrame, report: DataFrame, model, path: str | None = None):
        self.scored, self.report, self.model, self.path = scored, report, model, path


def _trained(t: Tables, name: str, params: tuple, rows, fit, score, report) -> Trained:
    """The stored model of these tables and parameters, fitted first if there is none.

    The rows are written once, in a layout that follows from their number and keys alone,
    since forests sample their rows by partition. Model, test scores and report are
    stored together, so later calls and other jobs use the same model.
    """
    snap = Snapshot.for_job(t, name, *params)
    path = f"{snap.path}/model"
    if not snap.published():
        data = snap.replace("rows", rows())
        key = data.columns[0]
        parts = LEAST_PARTS + data.count() // ROWS_PER_PART
        train = data.where("NOT is_test").repartition(parts, key).sortWithinPartitions(key)
        model = fit(train)
        model.write().overwrite().save(path)
        scored = snap.replace("scored", score(model.transform(data.where("is_test"))))
        snap.replace("report", report(scored))
        snap.publish()
    return Trained(snap.read("scored"), snap.read("report"), PipelineModel.load(path), path)


def _class_scores(scored: DataFrame, key: str, label: str) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(key, label, (probability >= 0.5).cast("int").alias("prediction"),
                         probability.alias("probability"))


def train_churn_model(t: Tables) -> Trained:
    """L2 logistic regression (C = 1), up to 1000 iterations, unscaled."""
    def rows():
        split = churn_holdout_split(t).select("customer_id", "is_test")
        return churn_dataset(t).join(split, "customer_id").select(
            "customer_id", "inactive", "is_test", F.col("total_orders").cast("double"),
            F.col("avg_order_value").cast("double"))

    def fit(train):
        return Pipeline(stages=[
            VectorAssembler(inputCols=["total_orders", "avg_order_value"], outputCol="features"),
            LogisticRegression(labelCol="inactive", maxIter=1000, regParam=1.0 / max(train.count(), 1),
                               standardization=False, tol=1e-8),
        ]).fit(train)

    return _trained(t, "train_churn_model", (), rows, fit,
                    lambda scored: _class_scores(scored, "customer_id", "inactive"),
                    lambda scored: classification_report(scored, "inactive"))


def _delivery_training(t: Tables, test_flag: str, zero_fill: bool = True) -> DataFrame:
    d = delivery_rows(t, zero_fill=zero_fill)
    if not zero_fill:
        d = d.filter(F.col("minutes_to_deliver").isNotNull())
    splits = delivery_holdout_splits(t).select("delivery_id", F.col(test_flag).alias("is_test"))
    return d.join(splits, "delivery_id")


def leaves_together(rows: DataFrame, tree: DecisionTreeClassifier | DecisionTreeRegressor) -> DataFrame:
    """All rows with their ``leaf`` in the tree fitted on them; rows of one leaf lie together.

    The first column is the key that deals rows to parts, so the layout follows from the rows alone.
    """
    key = rows.columns[0]
    parts = LEAST_PARTS + rows.count() // FOREST_ROWS_PER_PART
    found = tree.copy({tree.leafCol: "leaf"}).fit(rows).transform(rows)
    return found.select(*rows.columns, "leaf").repartition(parts, key).sortWithinPartitions("leaf", key)


def fit_forest(train: DataFrame, label: str, num_trees: int, max_depth: int, classes: bool = False) -> PipelineModel:
    """The delivery features' preprocessing and a forest, fitted as one pipeline.

    A classifier's rows have a ``weight``, and its nodes choose among the square root of all features.
    The forest reads its rows in the order of one tree's leaves. Its own trees mostly send
    neighbours the same way too, so a row adds to sums that the row before it used.
    """
    weight = "weight" if classes else None
    tree = (DecisionTreeClassifier if classes else DecisionTreeRegressor)(labelCol=label, maxDepth=max_depth, seed=SEED)
    prepared = Pipeline(stages=preprocessing(train)).fit(train)
    used = prepared.transform(train).select(train.columns[0], label, "features", *([weight] if weight else []))
    rows = leaves_together(used, tree.setWeightCol(weight) if weight else tree)
    share = math.sqrt if classes else float
    return PipelineModel([*prepared.stages, grow_forest(rows, label, weight, num_trees, max_depth, share, SEED, classes)])


def train_delivery_time_model(t: Tables, num_trees: int = 300, max_depth: int = MAX_DEPTH,
                              corrected: bool = False) -> Trained:
    """Random forest regressor of minutes_to_deliver, all features per split."""
    return _trained(
        t, "train_delivery_time_model", (num_trees, max_depth, corrected),
        lambda: _delivery_training(t, "in_time_test", zero_fill=not corrected),
        lambda train: fit_forest(train, "minutes_to_deliver", num_trees, max_depth),
        lambda scored: scored.select(
            "delivery_id", F.col("minutes_to_deliver").cast("bigint").alias("actual_minutes"),
            F.col("prediction").alias("predicted_minutes")),
        lambda scored: regression_metrics(scored, "actual_minutes", "predicted_minutes"))


def train_delivery_failure_model(t: Tables, num_trees: int = 300, max_depth: int = MAX_DEPTH) -> Trained:
    """Random forest classifier of failed_flag with balanced class weights."""
    def fit(train):
        counts = {r[0]: r[1] for r in train.groupBy("failed_flag").count().collect()}
        weights = [f"WHEN {c} THEN {sum(counts.values()) / (2.0 * n)!r}D" for c, n in sorted(counts.items())]
        weighted = train.withColumn("weight", F.expr(f"CASE failed_flag {' '.join(weights)} END"))
        return fit_forest(weighted, "failed_flag", num_trees, max_depth, classes=True)

    def report(scored):
        auc = BinaryClassificationEvaluator(labelCol="failed_flag", rawPredictionCol="probability") \
            .evaluate(scored)
        table = classification_report(scored, "failed_flag")
        return table.unionByName(t.spark.createDataFrame([("roc_auc", auc, auc, auc, 0)], table.schema))

    return _trained(t, "train_delivery_failure_model", (num_trees, max_depth),
                    lambda: _delivery_training(t, "in_failure_test"), fit,
                    lambda scored: _class_scores(scored, "delivery_id", "failed_flag"), report)


def score_delivery_failure_risk(t: Tables, num_trees: int = 300, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Failure probability of every delivery, by the stored failure model."""
    model = train_delivery_failure_model(t, num_trees, max_depth).model
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(delivery_rows(t)).select("delivery_id", probability.alias("failure_probability"))


def model_quality_report(t: Tables, num_trees: int = 300) -> DataFrame:
    """Held-out quality of the churn, failure and time models, one metric a row."""
    def classes(model: str, trained: Trained) -> DataFrame:
        table = trained.report.where("class <> 'roc_auc'")
        one = F.col("class") == "accuracy"
        metrics = F.when(one, F.array(F.struct(F.lit("accuracy").alias("metric"), F.col("recall").alias("value")))) \
            .otherwise(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                 for m in ("precision", "recall", "f1", "support")]))
        return table.select(F.lit(model).alias("model"), F.when(one, "all").otherwise(F.col("class")).alias("label"),
                            F.inline(metrics))

    minutes = train_delivery_time_model(t, num_trees).report
    return (classes("churn", train_churn_model(t))
            .unionByName(classes("delivery_failure", train_delivery_failure_model(t, num_trees)))
            .unionByName(minutes.select(F.lit("delivery_time").alias("model"), F.lit("all").alias("label"),
                                        F.expr("stack(2, 'mae', mae, 'r2', r2) AS (metric, value)"))))


def segment_restaurants(t: Tables, k: int = 3, as_of=None) -> Trained:
    """K-means on KPI features divided by their population deviation; the best of
    several starts. Segments are numbered by ascending mean revenue. The segments, their
    sizes (the report) and the model are stored together."""
    snap = Snapshot.for_job(t, "segment_restaurants", k, as_of)
    path = f"{snap.path}/model"
    if not snap.published():
        segments, model = _fit_segments(t, k, as_of)
        model.write().overwrite().save(path)
        segments = snap.replace("segments", segments)
        snap.replace("segment_sizes", segments.groupBy("segment").agg(F.count(F.lit(1)).alias("restaurants")))
        snap.publish()
    return Trained(snap.read("segments"), snap.read("segment_sizes"), KMeansModel.load(path), path)


def _fit_segments(t: Tables, k: int, as_of) -> tuple[DataFrame, KMeansModel]:
    """restaurant_id and segment, and the fitted model."""
    work_root(t.spark)  # sets the checkpoint folder of a local session
    kpi = V.restaurant_kpis(t, as_of).select(
        "restaurant_id", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])
    sds = kpi.agg(*[F.stddev_pop(c).alias(c) for c in SEGMENT_FEATURES]).first()
    scaled = kpi.select("restaurant_id", "revenue", *[
        (F.col(c) / F.lit(sds[c] if sds[c] else 1.0)).alias(f"_s_{c}") for c in SEGMENT_FEATURES])
    assembled = VectorAssembler(inputCols=[f"_s_{c}" for c in SEGMENT_FEATURES],
                                outputCol="features").transform(scaled).checkpoint()
    means = KMeans(k=k, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster")
    model = min((means.copy({means.seed: SEED + i}).fit(assembled) for i in range(SEGMENT_STARTS)),
                key=lambda fitted: fitted.summary.trainingCost)
    clustered = model.transform(assembled)
    order = (clustered.groupBy("cluster").agg(F.avg("revenue").alias("mr"))
             .orderBy("mr", "cluster").collect())
    mapping = {r.cluster: i for i, r in enumerate(order)}
    seg = F.lit(None).cast("int")
    for c, i in mapping.items():
        seg = F.when(F.col("cluster") == c, F.lit(i)).otherwise(seg)
    return clustered.select("restaurant_id", seg.alias("segment")), model


def restaurant_segment_points(t: Tables, as_of=None) -> DataFrame:
    """Delivery minutes and revenue of each restaurant, with its segment."""
    return V.restaurant_kpis(t, as_of).join(segment_restaurants(t, as_of=as_of).scored, "restaurant_id").select(
        "restaurant_id", "segment", "avg_delivery_minutes", "revenue")
