"""TF-IDF bot classifiers: class-balanced logistic regression and an
RBF-kernel classifier approximated with a Nystroem feature map.

Features come from the long-form TF-IDF of ``botsift.operators.text``.

* Logistic regression minimises 0.5 |b|^2 + C * sum_i w_i * L(y_i, p_i)
  with distributed L-BFGS (``botsift.operators.logistic``) over each
  document's sparse entries (at most one per vocabulary term).  Scoring is
  a broadcast join of the long-form weights with the coefficients (bounded
  by the vocabulary size) and a grouped sum, so it never leaves the JVM.
* The kernel model maps each document to its Nystroem features for the RBF
  kernel exp(-gamma |x - y|^2) (Williams and Seeger, 2001): kernel values to
  a bounded, hash-chosen set of landmark documents times K_mm^(-1/2), with
  gamma = 1 / (n_features * Var(X)).  The same balanced logistic regression
  on those features gives probabilities directly.  The map runs in a pandas
  UDF over each document's sparse entries.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.operators import text as tx
from botsift.operators.logistic import fit_together

log = logging.getLogger(__name__)

MODEL_KINDS = ("logreg", "svc")
DEFAULT_C = 1.0
KERNEL_COMPONENTS = 256
MAX_ITER = 1000
# Stop when |grad|^2 <= GTOL * objective; with the unit L2 penalty this bounds
# the relative objective gap by about GTOL / 2.
GTOL = 1e-9


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder."""
    from botsift.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_LANDMARK_CACHE: dict = {}


def _dense_landmarks(kernel: dict, n_features: int) -> np.ndarray:
    """(n_features x m) matrix of the landmark documents, built once per
    Python worker from their sparse entries."""
    key = (kernel["fingerprint"], n_features)
    if key not in _LANDMARK_CACHE:
        m = len(kernel["landmark_indices"])
        dense = np.zeros((n_features, m))
        for j, (idx, val) in enumerate(zip(kernel["landmark_indices"], kernel["landmark_values"])):
            dense[np.asarray(idx, dtype=np.int64), j] = val
        _LANDMARK_CACHE.clear()
        _LANDMARK_CACHE[key] = dense
    return _LANDMARK_CACHE[key]


def nystroem_features(indices: pd.Series, values: pd.Series, kernel: dict, n_features: int) -> pd.Series:
    """k(x, landmarks) @ K_mm^(-1/2) for each sparse row, with the RBF kernel
    k(x, y) = exp(-gamma |x - y|^2)."""
    dense = _dense_landmarks(kernel, n_features)
    norms = np.asarray(kernel["landmark_norms"])
    normalizer = np.asarray(kernel["normalizer"])
    gamma = kernel["gamma"]
    out = []
    for idx, val in zip(indices, values):
        idx = np.asarray(idx if idx is not None else [], dtype=np.int64)
        val = np.asarray(val if val is not None else [], dtype=np.float64)
        dots = val @ dense[idx] if len(idx) else np.zeros(len(norms))
        k = np.exp(-gamma * np.maximum(val @ val + norms - 2.0 * dots, 0.0))
        out.append(k @ normalizer)
    return pd.Series(out)


def _nystroem_udf(kernel: dict, n_features: int):
    @F.pandas_udf("array<double>")
    def nystroem(indices: pd.Series, values: pd.Series) -> pd.Series:
        return nystroem_features(indices, values, kernel, n_features)
    return nystroem


def fit_nystroem(arrays: DataFrame, key, gamma: float, components: int, seed: int) -> dict:
    """Landmarks and normaliser of the Nystroem map (Williams and Seeger,
    2001).  Landmarks are the ``components`` documents with the smallest
    seeded hash of their key, so the set is bounded and repeatable; only
    they and an m x m matrix reach the driver."""
    h = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))
    rows = arrays.filter(F.size("indices") > 0).withColumn("_h", h).orderBy("_h").limit(components) \
                 .select("indices", "values").collect()
    idx = [list(map(int, r["indices"])) for r in rows]
    val = [list(map(float, r["values"])) for r in rows]
    used = sorted({j for i in idx for j in i})
    where = {j: k for k, j in enumerate(used)}
    dense = np.zeros((len(rows), len(used)))
    for r, (i, v) in enumerate(zip(idx, val)):
        dense[r, [where[j] for j in i]] = v
    norms = (dense * dense).sum(axis=1)
    gram = np.exp(-gamma * np.maximum(norms[:, None] + norms[None, :] - 2.0 * dense @ dense.T, 0.0))
    evals, evecs = np.linalg.eigh(gram)
    keep = evals > 1e-10 * max(evals.max(), 1e-300)
    normalizer = evecs[:, keep] / np.sqrt(evals[keep])
    fingerprint = hashlib.md5(json.dumps([idx, val, gamma]).encode()).hexdigest()
    return {"type": "nystroem", "gamma": gamma, "components": int(keep.sum()), "seed": seed,
            "landmark_indices": idx, "landmark_values": val, "landmark_norms": norms.tolist(),
            "normalizer": normalizer.tolist(), "fingerprint": fingerprint}


def balanced_weights(labels: DataFrame, label: str = "is_bot") -> dict[int, float]:
    """n / (k * n_c) per class present (1.0 with one class)."""
    counts = {int(r[label]): int(r["n"]) for r in
              labels.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def _sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


class BotModel:
    """Vocabulary, idf and a fitted linear classifier (over TF-IDF for
    ``logreg``, over Nystroem features for ``svc``)."""

    def __init__(self, vocabulary: DataFrame, kind: str, coefficients, intercept: float,
                 n_features: int, kernel: dict | None = None, params: dict | None = None):
        self.vocabulary = vocabulary
        self.kind = kind
        self.coef = np.asarray(coefficients, dtype=np.float64)
        self.intercept = float(intercept)
        self.n_features = n_features
        self.kernel = kernel
        self.params = params or {}

    # ----- features -------------------------------------------------------
    def tfidf(self, doc_terms: DataFrame, key=PARTICIPANT_KEY) -> DataFrame:
        return tx.tfidf_long(doc_terms, self.vocabulary, key, max_features=self.n_features)

    def feature_rows(self, keys: DataFrame, doc_terms: DataFrame, key=PARTICIPANT_KEY) -> DataFrame:
        """keys + (indices, values): the classifier's input per document."""
        arrays = tx.tfidf_arrays(doc_terms, self.vocabulary, key, self.n_features)
        empty_i, empty_v = F.array().cast("array<int>"), F.array().cast("array<double>")
        rows = keys.join(arrays, key, "left").withColumn("indices", F.coalesce("indices", empty_i)) \
                   .withColumn("values", F.coalesce("values", empty_v))
        if self.kind == "logreg":
            return rows
        nystroem = _nystroem_udf(self.kernel, self.n_features)
        dense = F.sequence(F.lit(0), F.lit(self.kernel["components"] - 1))
        return rows.withColumn("values", nystroem("indices", "values")).withColumn("indices", dense)

    # ----- scoring --------------------------------------------------------
    def coefficients(self) -> DataFrame:
        """(term_index, coefficient) of the linear model over TF-IDF."""
        spark = self.vocabulary.sparkSession
        return spark.createDataFrame([(i, float(v)) for i, v in enumerate(self.coef)],
                                     "term_index bigint, coefficient double")

    def score_terms(self, keys: DataFrame, doc_terms: DataFrame, key=PARTICIPANT_KEY) -> DataFrame:
        """Bot probability of every row of ``keys`` (documents without any
        vocabulary term included) from its (key, term, count) rows, or
        those of ``message_terms``."""
        keys = keys.select(*key)
        if self.kind == "logreg":
            margins = tx.tfidf_dot(doc_terms, self.vocabulary, self.coefficients(), key, self.n_features)
            margin = F.lit(self.intercept) + F.coalesce(F.col("dot"), F.lit(0.0))
            return keys.join(margins, key, "left").select(*key, _sigmoid(margin).alias("is_bot_probability"))
        feats = self.feature_rows(keys, doc_terms, key)
        coef = F.array(*[F.lit(float(v)) for v in self.coef])
        dot = F.aggregate(F.zip_with("values", coef, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        return feats.select(*key, _sigmoid(F.lit(self.intercept) + dot).alias("is_bot_probability"))

    def score_messages(self, keys: DataFrame, messages: DataFrame, key=PARTICIPANT_KEY,
                       order: str | Column = "pos", text: str = "text", chunk: Column | None = None) -> DataFrame:
        """Score the documents formed by each key's messages in order."""
        return self.score_terms(keys, tx.message_terms(messages, key, order, text, chunk), key)

    def score_texts(self, texts: DataFrame, key, text: str = "text") -> DataFrame:
        """Score each row's text as a whole document; returns key + probability."""
        return self.score_terms(texts.select(*key), tx.text_term_counts(texts, key, text), key)

    # ----- persistence ----------------------------------------------------
    def save(self, path: str) -> str:
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark.createDataFrame([(i, float(v)) for i, v in enumerate(self.coef)],
                              "position bigint, coefficient double") \
             .write.mode("overwrite").parquet(f"{path}/coefficients")
        meta = {"kind": self.kind, "n_features": self.n_features, "kernel": self.kernel,
                "params": self.params, "intercept": repr(self.intercept)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite") \
             .parquet(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BotModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").collect()[0]["meta"])
        rows = spark.read.parquet(f"{path}/coefficients").orderBy("position").collect()
        return cls(spark.read.parquet(f"{path}/vocabulary"), meta["kind"],
                   [r["coefficient"] for r in rows], float(meta["intercept"]), meta["n_features"],
                   meta.get("kernel"), meta.get("params"))


@dataclass
class TrainingFeatures:
    """Vocabulary and classifier input of one training set, shared by every
    classifier fitted on it."""
    vocabulary: DataFrame
    n_features: int
    labels: DataFrame
    doc_terms: DataFrame
    train_terms: DataFrame
    num_docs: int
    weights: dict
    params: dict
    key: list


def fit_features(doc_terms: DataFrame, labels: DataFrame, min_df: int = tx.DEFAULT_MIN_DF,
                 max_features: int = tx.DEFAULT_MAX_FEATURES, key=PARTICIPANT_KEY,
                 matched: bool = False) -> TrainingFeatures:
    """Fit the vocabulary and idf of a training set (one row per document in
    ``labels``: key + is_bot; ``doc_terms``: (key, term, count), or the rows of
    ``message_terms``).  With ``matched``, those are the documents in ``labels`` and
    no others, so their many terms needn't meet the labels."""
    labels = cut_lineage(labels.select(*key, F.col("is_bot").cast("bigint").alias("is_bot")))
    num_docs = labels.count()
    if num_docs == 0:
        raise ValueError("empty training set")
    train_terms = doc_terms if matched else doc_terms.join(labels.select(*key), key, "left_semi")
    vocabulary = cut_lineage(tx.fit_vocabulary(train_terms, num_docs, min_df, max_features))
    params = {"min_df": min_df, "max_features": max_features, "class_weight": "balanced"}
    return TrainingFeatures(vocabulary, vocabulary.count(), labels, doc_terms, train_terms, num_docs,
                            balanced_weights(labels), params, list(key))


@dataclass
class ClassifierInput:
    """A model without coefficients, and the rows that they are fitted on."""
    model: BotModel
    rows: DataFrame
    num_inputs: int


def classifier_input(features: TrainingFeatures, kind: str = "logreg", c: float = DEFAULT_C, seed: int = 42,
                     components: int = KERNEL_COMPONENTS) -> ClassifierInput:
    """Class-balanced rows (indices, values, label, weight) for a classifier over fitted features."""
    if kind not in MODEL_KINDS:
        raise ValueError(f"unknown model class {kind!r}; expected one of {MODEL_KINDS}")
    key, n_features = features.key, features.n_features
    params = dict(features.params, C=c)
    model = BotModel(features.vocabulary, kind, np.zeros(0), 0.0, n_features, None, params)
    if kind == "svc":
        tfidf = tx.tfidf_long(features.train_terms, features.vocabulary, key, params["max_features"])
        sums = tfidf.agg(F.sum("weight").alias("s1"), F.sum(F.col("weight") * F.col("weight")).alias("s2")) \
                    .collect()[0]
        cells = float(features.num_docs) * max(n_features, 1)
        s1, s2 = float(sums["s1"] or 0.0), float(sums["s2"] or 0.0)
        variance = s2 / cells - (s1 / cells) ** 2
        gamma = 1.0 / (max(n_features, 1) * variance) if variance > 0 else 1.0
        model.kernel = fit_nystroem(tx.tfidf_arrays(features.train_terms, features.vocabulary, key,
                                                    params["max_features"]), key, gamma, components, seed)
        params.update({"kernel": "rbf", "gamma": gamma, "components": model.kernel["components"]})
    weights = F.create_map(*[x for k, w in features.weights.items() for x in (F.lit(k), F.lit(float(w)))])
    # Labels meet the weights of all documents: those are smaller than the terms of the labelled ones.
    rows = model.feature_rows(features.labels, features.doc_terms, key) \
        .select("indices", "values", F.col("is_bot").alias("label"), weights[F.col("is_bot")].alias("weight")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    return ClassifierInput(model, rows, n_features if kind == "logreg" else model.kernel["components"])


def fit_classifiers(inputs: list[ClassifierInput], c: float = DEFAULT_C, max_iter: int = MAX_ITER,
                    gtol: float = GTOL) -> list[BotModel]:
    """Fit the coefficients of several classifiers in the same passes."""
    fitted = fit_together([(i.rows, i.num_inputs) for i in inputs], c=c, max_iter=max_iter, gtol=gtol)
    for given in inputs:
        given.rows.unpersist()
    for given, (coef, intercept, info) in zip(inputs, fitted):
        model = given.model
        model.coef, model.intercept = coef, intercept
        model.params.update({"iterations": int(info["iterations"]), "objective": float(info["objective"]),
                             "converged": info["converged"]})
        if not info["converged"]:
            log.warning("the %s fit stopped after %s iterations before it converged", model.kind, info["iterations"])
    return [given.model for given in inputs]


def fit_classifier(features: TrainingFeatures, kind: str = "logreg", c: float = DEFAULT_C, seed: int = 42,
                   components: int = KERNEL_COMPONENTS, max_iter: int = MAX_ITER, gtol: float = GTOL) -> BotModel:
    """Fit a class-balanced classifier over fitted training features."""
    return fit_classifiers([classifier_input(features, kind, c, seed, components)], c, max_iter, gtol)[0]


def fit_bot_model(doc_terms: DataFrame, labels: DataFrame, kind: str = "logreg", c: float = DEFAULT_C,
                  min_df: int = tx.DEFAULT_MIN_DF, max_features: int = tx.DEFAULT_MAX_FEATURES,
                  seed: int = 42, components: int = KERNEL_COMPONENTS, key=PARTICIPANT_KEY,
                  max_iter: int = MAX_ITER, gtol: float = GTOL, matched: bool = False) -> BotModel:
    """Fit vocabulary, idf and a class-balanced classifier.

    ``labels`` has one row per training document (key + is_bot);
    ``doc_terms`` holds (key, term, count) rows, or those of ``message_terms``, at
    least for those documents; with ``matched``, for no others.
    """
    if kind not in MODEL_KINDS:
        raise ValueError(f"unknown model class {kind!r}; expected one of {MODEL_KINDS}")
    features = fit_features(doc_terms, labels, min_df, max_features, key, matched)
    return fit_classifier(features, kind, c, seed, components, max_iter, gtol)
