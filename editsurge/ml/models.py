"""Model families on one interface: fit on a DataFrame of features, score any DataFrame
that has the feature columns, save with the feature order, load without refitting.

- ``random_forest`` and ``boosted_trees``: trees on the raw features, grown inside tasks that
  hold all training rows (``editsurge.ml.trees``) or, where these are too many, by MLlib.
- ``linear_svc``: compressed features, scaled by figures of the training rows, then a linear
  SVM with the hinge or squared hinge loss (``editsurge.ml.svm``).
- ``mlp``: compressed and scaled features into a small net trained in mini-batches, positives
  weighted ``pos_weight`` (``editsurge.ml.net``).

Scaling is ``standard`` (mean and deviation) or ``robust`` (median and interquartile range).

Scoring adds ``prediction`` (0/1), ``probability`` (of class 1) and ``logit``.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.functions.stats import sigmoid
from editsurge.ml import forest, net, scaling, svm, trees
from editsurge.operators.features import FEATURES, compress_features, compressed

SCALED_FAMILIES = ["linear_svc", "mlp"]
FAMILIES = ["random_forest", "boosted_trees", *SCALED_FAMILIES]


def _numeric(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def feature_array(features) -> Column:
    """The features as tree models see them: doubles, 0 where missing."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])


def _logit_from_probability(p):
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.log(q / (1 - q))


class Model:
    family: str = ""

    def __init__(self, features=FEATURES):
        self.features = list(features)

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        meta = {"family": self.family, "features": self.features, **self.extra_meta()}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
        self._save(path)

    def extra_meta(self) -> dict:
        return {}

    def _save(self, path: str) -> None:
        raise NotImplementedError

    def feature_importances(self):
        return None


_TREE_CLASSES = {"random_forest": "org.apache.spark.ml.classification.RandomForestClassificationModel",
                 "boosted_trees": "org.apache.spark.ml.classification.GBTClassificationModel"}


class TreeModel(Model):
    """An MLlib tree ensemble held by its JVM handle.

    The estimator is fitted on its JVM side and the fitted model is kept as the JVM
    object: PySpark's Python model wrapper builds one Python object per tree when it is
    created, which costs seconds per fit for large forests and would dominate a search.
    """

    def __init__(self, jmodel, family: str, features=FEATURES):
        super().__init__(features)
        self.jmodel = jmodel
        self.family = family
        self.assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")

    def transform(self, df: DataFrame) -> DataFrame:
        assembled = self.assembler.transform(_numeric(df, self.features))
        out = DataFrame(self.jmodel.transform(assembled._jdf), df.sparkSession)
        p = vector_to_array(F.col("probability"))[1]
        return (out.withColumn("probability", p).withColumn("prediction", F.col("prediction").cast("int"))
                .withColumn("logit", _logit_from_probability(F.col("probability")))
                .drop("features", "rawPrediction"))

    def _save(self, path: str) -> None:
        self.jmodel.write().overwrite().save(f"{path}/model")

    def feature_importances(self):
        return list(self.jmodel.featureImportances().toArray())


class NodeTableModel(Model):
    """A tree ensemble held as the table of its nodes."""

    def __init__(self, nodes: pa.Table, family: str, max_depth: int, features=FEATURES):
        super().__init__(features)
        self.nodes, self.family, self.max_depth = nodes, family, max_depth

    def transform(self, df: DataFrame) -> DataFrame:
        if self.family == "random_forest":
            ensemble = forest.Nodes(forest.forest_table(self.nodes), [self.max_depth])
        else:
            ensemble = forest.Boosted({c: self.nodes[c].to_numpy() for c in self.nodes.column_names}, self.max_depth)

        @F.arrow_udf("double")
        def lead(x: pa.Array) -> pa.Array:
            x = x.flatten().to_numpy().reshape(len(x), -1)
            return pa.array(np.concatenate([np.zeros(0), *[ensemble.lead(x[lo:lo + forest.BLOCK]) for lo in range(0, len(x), forest.BLOCK)]]))

        return (df.withColumn("_lead", lead(feature_array(self.features)))
                .withColumn("probability", (1 + F.col("_lead")) / 2).withColumn("prediction", (F.col("_lead") > 0).cast("int"))
                .withColumn("logit", _logit_from_probability(F.col("probability"))).drop("_lead"))

    def extra_meta(self) -> dict:
        return {"max_depth": self.max_depth}

    def _save(self, path: str) -> None:
        SparkSession.getActiveSession().createDataFrame(self.nodes, trees.NODES).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")

    def feature_importances(self):
        return trees.importances(self.nodes, len(self.features), by_tree=self.family == "random_forest")


def _fit_trees(train: DataFrame, family: str, params: dict, seed: int, features=FEATURES) -> Model:
    if 0 < train.count() <= trees.TASK_ROWS:
        count, depth = int(params.get("n_estimators", 100)), int(params.get("max_depth", 5 if family == "random_forest" else 3))
        nodes = trees.fit_in_tasks(train, feature_array(features), family, count, depth, float(params.get("learning_rate", 0.3)), seed)
        return NodeTableModel(nodes, family, depth, features)
    return _fit_mllib_trees(train, family, params, seed, features)


def _fit_mllib_trees(train: DataFrame, family: str, params: dict, seed: int, features=FEATURES) -> TreeModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    if family == "random_forest":
        clf = RandomForestClassifier(labelCol="target", featuresCol="features", seed=seed,
                                     numTrees=int(params.get("n_estimators", 100)),
                                     maxDepth=int(params.get("max_depth", 5)))
    else:
        clf = GBTClassifier(labelCol="target", featuresCol="features", seed=seed,
                            maxDepth=int(params.get("max_depth", 3)), maxIter=int(params.get("n_estimators", 100)),
                            stepSize=float(params.get("learning_rate", 0.3)))
    data = assembler.transform(_numeric(train, features).withColumn("target", F.col("target").cast("double")))
    return TreeModel(clf._fit_java(data), family, features)


class ScaledModel(Model):
    """Compression and a scaler fitted on training rows, then a linear or neural model."""

    def __init__(self, family: str, center: dict, scale: dict, features=FEATURES):
        super().__init__(features)
        self.family, self.center, self.scale = family, center, scale

    def extra_meta(self) -> dict:
        return {"center": self.center, "scale": self.scale}


class LinearSVCModel(ScaledModel):
    def __init__(self, center, scale, weights, features=FEATURES):
        super().__init__("linear_svc", center, scale, features)
        self.weights = np.asarray(weights, dtype=float)

    def transform(self, df: DataFrame) -> DataFrame:
        z = F.lit(float(self.weights[-1]))
        for c, e in _scaled_exprs(self).items():
            z = z + e * F.lit(float(self.weights[self.features.index(c)]))
        return (df.withColumn("logit", z)
                .withColumn("prediction", (F.col("logit") > 0).cast("int"))
                .withColumn("probability", sigmoid(F.col("logit"))))

    def extra_meta(self) -> dict:
        return {**super().extra_meta(), "weights": self.weights.tolist()}

    def _save(self, path: str) -> None:
        return None


def _scaled_exprs(model: ScaledModel):
    return {c: (compressed(c) - F.lit(model.center[c])) / F.lit(model.scale[c]) for c in model.features}


class MLPModel(ScaledModel):
    def __init__(self, center, scale, weights, sizes, features=FEATURES):
        super().__init__("mlp", center, scale, features)
        self.weights, self.sizes = np.asarray(weights, dtype=float), list(sizes)

    def transform(self, df: DataFrame) -> DataFrame:
        return (net.with_logit(df, F.array(*_scaled_exprs(self).values()), self.weights, self.sizes)
                .withColumn("probability", sigmoid(F.col("logit")))
                .withColumn("prediction", (F.col("logit") >= 0).cast("int")))

    def extra_meta(self) -> dict:
        return {**super().extra_meta(), "weights": self.weights.tolist(), "sizes": self.sizes}

    def _save(self, path: str) -> None:
        return None


def fit_scaler(train: DataFrame, method: str = "standard", features=FEATURES) -> tuple[dict, dict]:
    """Centre and scale of every compressed feature over the rows of ``train``."""
    fit = {"standard": scaling.standard_fit, "robust": scaling.robust_fit}[method]
    return fit(compress_features(train), features)


def fit_model(train: DataFrame, family: str, params: dict, seed: int, features=FEATURES, scaler: tuple[dict, dict] | None = None) -> Model:
    """Fit one model of ``family`` with ``params`` on the rows of ``train`` only.

    ``scaler``: what ``fit_scaler`` gave for the same rows, if it is already known.
    """
    if family in ("random_forest", "boosted_trees"):
        return _fit_trees(train, family, params, seed, features)
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    center, scale = scaler or fit_scaler(train, params.get("scale", "standard"), features)
    scaled = _scaled_exprs(ScaledModel(family, center, scale, features))
    if family == "linear_svc":
        prepared = train.select("target", *[e.alias(c) for c, e in scaled.items()])
        w = svm.fit_svm(prepared, features, "target", c=float(params.get("c", 1.0)), loss=params.get("loss", "squared_hinge"))
        return LinearSVCModel(center, scale, w, features)
    shape = {"hidden": int(params.get("hidden", 2)), "width": int(params.get("width", 8))}
    options = {k: params[k] for k in ("passes", "batch_size", "rate", "dropout", "pos_weight") if k in params}
    weights = net.fit_net(train, F.array(*scaled.values()), F.col("target"), len(features), seed, **shape, **options)
    return MLPModel(center, scale, weights, [len(features), *[shape["width"]] * shape["hidden"], 1], features)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved by ``Model.save``, without refitting."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    family, features = meta["family"], meta["features"]
    if "max_depth" in meta:
        return NodeTableModel(trees.in_order(spark.read.parquet(f"{path}/nodes")), family, meta["max_depth"], features)
    if family in ("random_forest", "boosted_trees"):
        jvm = spark.sparkContext._jvm
        cls = jvm
        for part in _TREE_CLASSES[family].split("."):
            cls = getattr(cls, part)
        return TreeModel(cls.load(f"{path}/model"), family, features)
    if family == "linear_svc":
        return LinearSVCModel(meta["center"], meta["scale"], meta["weights"], features)
    if family == "mlp":
        return MLPModel(meta["center"], meta["scale"], meta["weights"], meta["sizes"], features)
    raise ValueError(f"unknown model family {family!r}")
