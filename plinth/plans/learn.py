"""Learned fill-ins for missing attributes: building height and building class.

Both jobs start from the current row of every feature (highest version),
derive features from the row and its footprint (area in the local UTM
zone, centroid, vertex count), train a Spark MLlib tree ensemble on the
rows that have the attribute, and predict it for the rows that lack it.
Training is distributed (tree histograms are aggregated across
partitions); the prepared feature table is checkpointed so training
passes do not recompute the geometry.

``evaluate_*`` hold out a random fifth of the training rows and report
the model's error next to a simple baseline, for acceptance checks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.operators import shapes as S
from plinth.plans.quality import latest_rows
from plinth.sources import storage
from plinth.sources import tables as T

CATEGORICAL = ("class", "subtype", "roof_shape", "roof_material")
# Values of a categorical input that are told apart; the rest count as one.
MAX_CATEGORIES = 60
NUMERIC = ("area_m2", "centroid_lon", "centroid_lat", "num_floors_f", "has_floors", "level_f", "vertices", "height_f", "has_height")


def _frequent(df: DataFrame, column: str):
    """The column with all but its most frequent values put together, so that trees can split on any attribute."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    kept = [r[0] for r in counts.orderBy(F.desc("count"), column).limit(MAX_CATEGORIES).collect()]
    return F.when(F.col(column).isin(kept), F.col(column)).when(F.col(column).isNotNull(), F.lit("(other)"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with model inputs derived from the row and its footprint; has_geometry tells if it has one."""
    storage.checkpoint_root(spark)
    cur = latest_rows(T.footprints(spark, data_dir))
    df = S.with_geom(cur).withColumn("has_geometry", F.col("geometry").isNotNull())
    df = S.with_areas(df, local="area_m2", zone56=None)
    df = df.withColumn("vertices", F.expr(G.num_vertices(S.GEOM)).cast("double"))
    df = df.withColumns(
        {
            "vertices": F.coalesce(F.col("vertices"), F.lit(0.0)),
            "num_floors_f": F.coalesce(F.col("num_floors").cast("double"), F.lit(-1.0)),
            "has_floors": F.col("num_floors").isNotNull().cast("double"),
            "level_f": F.coalesce(F.col("level").cast("double"), F.lit(0.0)),
            "height_f": F.coalesce(F.col("height"), F.lit(-1.0)),
            "has_height": F.col("height").isNotNull().cast("double"),
            "area_m2": F.coalesce(F.col("area_m2"), F.lit(0.0)),
            "centroid_lon": F.coalesce(F.col("centroid_lon"), F.lit(0.0)),
            "centroid_lat": F.coalesce(F.col("centroid_lat"), F.lit(0.0)),
        }
    )
    # Saved before the categories are counted, so that the layer is reduced once.
    df = storage.durable(df.select("id", "height", "has_geometry", *CATEGORICAL, *NUMERIC))
    return df.withColumns({f"{c}_f": _frequent(df, c) for c in CATEGORICAL})


def _indexers(cols):
    return [StringIndexer(inputCol=f"{c}_f", outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]


def height_pipeline(seed: int = 7) -> Pipeline:
    cats = list(CATEGORICAL)
    nums = [c for c in NUMERIC if c not in ("height_f", "has_height")]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in cats] + nums, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="height", lossType="absolute", maxIter=40, maxDepth=5, maxBins=64, seed=seed)
    return Pipeline(stages=[*_indexers(cats), assembler, gbt])


def class_pipeline(seed: int = 7) -> Pipeline:
    cats = [c for c in CATEGORICAL if c != "class"]
    label = StringIndexer(inputCol="class", outputCol="label")
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in cats] + list(NUMERIC), outputCol="features")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=10, maxBins=64, seed=seed)
    return Pipeline(stages=[label, *_indexers(cats), assembler, rf])


def impute_missing_height(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Predicted height (metres, > 0) for every current footprint that has geometry but no height."""
    feats = feature_table(spark, data_dir)
    model = height_pipeline(seed).fit(feats.filter(F.col("height") > 0))
    missing = feats.filter(F.col("height").isNull() & F.col("has_geometry"))
    pred = model.transform(missing)
    return pred.select("id", F.greatest(F.col("prediction"), F.lit(0.5)).alias("predicted_height"))


def predict_building_class(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Predicted class, one of the classes seen in training, for every current footprint without one."""
    feats = feature_table(spark, data_dir)
    model = class_pipeline(seed).fit(feats.filter(F.col("class").isNotNull()))
    labels = model.stages[0].labels
    # Without the first stage, which indexes the labels.
    pred = PipelineModel(model.stages[1:]).transform(feats.filter(F.col("class").isNull()))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)
    return to_name.transform(pred).select("id", "predicted_class")


def evaluate_height(spark: SparkSession, data_dir: str, seed: int = 7) -> dict:
    """Hold out a random fifth; MAE of the model and of the per-class median baseline on it."""
    train_all = feature_table(spark, data_dir).filter(F.col("height") > 0)
    train, test = train_all.randomSplit([0.8, 0.2], seed=seed)
    model = height_pipeline(seed).fit(train)
    mae = model.transform(test).select(F.avg(F.abs(F.col("prediction") - F.col("height")))).first()[0]
    med = train.groupBy("class").agg(F.percentile("height", 0.5).alias("_med"))
    overall = train.select(F.percentile("height", 0.5)).first()[0]
    base = test.join(med, test["class"].eqNullSafe(med["class"]), "left").select(
        F.avg(F.abs(F.coalesce("_med", F.lit(overall)) - F.col("height")))
    ).first()[0]
    return {"mae": mae, "baseline_mae": base}


def evaluate_class(spark: SparkSession, data_dir: str, seed: int = 7) -> dict:
    """Hold out a random fifth; accuracy of the model and of always predicting the commonest class."""
    train_all = feature_table(spark, data_dir).filter(F.col("class").isNotNull())
    train, test = train_all.randomSplit([0.8, 0.2], seed=seed)
    model = class_pipeline(seed).fit(train)
    labels = model.stages[0].labels
    pred = IndexToString(inputCol="prediction", outputCol="pc", labels=labels).transform(model.transform(test))
    acc = pred.select(F.avg((F.col("pc") == F.col("class")).cast("double"))).first()[0]
    top = train.groupBy("class").count().orderBy(F.desc("count"), "class").first()["class"]
    base = test.select(F.avg((F.col("class") == F.lit(top)).cast("double"))).first()[0]
    return {"accuracy": acc, "baseline_accuracy": base}
