"""Training, evaluation, sweeps and scoring over a dataset folder.

A training table is prepared once per job: the term counts of every
labelled train participant's document and the participants' clean labels,
both materialised in the checkpoint folder.  Each run then filters labels,
splits, fits and evaluates against that table.
"""

from __future__ import annotations

import datetime
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.operators import dialogs, label_review, metrics, models, split, text
from botsift.operators.dialogs import GRID_CONSENT, GRID_NUM_ESTIMATES
from botsift.plans import tracking
from botsift.plans.registry_jobs import registry_dir
from botsift.session import fresh_path
from botsift.sources.sinks import write_submission
from botsift.sources.tables import read_table

log = logging.getLogger(__name__)

EXPERIMENT = "bot-sweep"
MODEL_ORDER = ("logreg", "svc")
RUN_COLUMNS = ["run_name", "model_class", "num_estimates", "consent_threshold",
               "train_num_dialogs", "val_num_dialogs", "train_logloss", "train_accuracy",
               "train_roc_auc", "train_f1", "val_logloss", "val_accuracy", "val_roc_auc", "val_f1"]
RUN_SCHEMA = ("run_name string, model_class string, num_estimates bigint, consent_threshold double, "
              "train_num_dialogs bigint, val_num_dialogs bigint, train_logloss double, "
              "train_accuracy double, train_roc_auc double, train_f1 double, val_logloss double, "
              "val_accuracy double, val_roc_auc double, val_f1 double")


@dataclass
class TrainingTable:
    """Documents and clean labels of the labelled train participants.

    ``documents`` has the rows of ``text.message_terms`` with the columns of their labels."""
    documents: DataFrame
    labels: DataFrame

    @property
    def doc_terms(self) -> DataFrame:
        """(key..., term, count) of the documents."""
        return text.term_rows(self.documents)


def prepare_training_table(spark: SparkSession, base_dir: str) -> TrainingTable:
    chat = read_table(spark, base_dir, "chat_messages")
    labels = dialogs.labelled_speakers(chat, read_table(spark, base_dir, "participant_labels"))
    labels = models.cut_lineage(labels)
    # Labels meet the texts, which are much smaller than their terms, and stay beside them.
    said = dialogs.text_messages(chat, "train").join(labels, PARTICIPANT_KEY)
    documents = text.message_terms(said, labels.columns, copies=True)
    # Kept as one array for each document: rows of single terms would repeat its key.  In Parquet
    # files repeated terms take little space, and Spark's checkpoints aren't compressed.
    path = fresh_path(spark, "training_terms")
    documents.write.parquet(path)
    return TrainingTable(spark.read.schema(documents.schema).parquet(path), labels)


def training_documents(table: TrainingTable) -> DataFrame:
    """The documents of the default ``training_labels``, found by their own label columns."""
    return dialogs.consensus_filter(table.documents)


def training_labels(table: TrainingTable, num_estimates: int = 1, consent_threshold: float = 0.8,
                    missing_votes: str = "pass") -> DataFrame:
    return dialogs.consensus_filter(table.labels, num_estimates, consent_threshold, missing_votes) \
        .select(*PARTICIPANT_KEY, "is_bot")


def run_name(model_class: str, num_estimates: int, consent_threshold: float) -> str:
    return f"{model_class}-ne{num_estimates}-ct{consent_threshold:.1f}"


def _evaluate(model: models.BotModel, table: TrainingTable, parts: DataFrame) -> dict:
    scored = model.score_terms(parts, table.documents).join(parts, PARTICIPANT_KEY)
    evaluated = metrics.evaluate(scored, by="split", label="is_bot", prob="is_bot_probability")
    result = {}
    for row in evaluated.collect():
        for name in ("num_dialogs", "logloss", "accuracy", "roc_auc", "f1"):
            result[f"{row['split']}_{name}"] = row[name]
    for part in ("train", "val"):
        result.setdefault(f"{part}_num_dialogs", 0)
    return result


def _classifier_inputs(table: TrainingTable, labels: DataFrame, classes, seed: int) -> tuple[DataFrame, dict]:
    """The split of ``labels``, and what each class is fitted on: they share the train part's vocabulary.

    The value of a class that can't be prepared is its error."""
    parts = models.cut_lineage(split.stratified_split(labels, PARTICIPANT_KEY, "is_bot", seed))
    features = models.fit_features(table.documents, parts.filter(F.col("split") == "train"))
    inputs = {}
    for kind in classes:
        try:
            inputs[kind] = models.classifier_input(features, kind, seed=seed)
        except Exception as exc:
            inputs[kind] = exc
    return parts, inputs


def fit_and_evaluate(table: TrainingTable, labels: DataFrame, model_class: str = "logreg",
                     seed: int = 42):
    """Split, fit on the train part, evaluate both parts.

    Returns ``(model, metrics)`` with metrics keyed ``train_*`` / ``val_*``.
    """
    parts, inputs = _classifier_inputs(table, labels, (model_class,), seed)
    if isinstance(inputs[model_class], Exception):
        raise inputs[model_class]
    model = models.fit_classifiers([inputs[model_class]])[0]
    return model, _evaluate(model, table, parts)


def _run_params(num_estimates: int, consent_threshold: float, model_class: str) -> dict:
    params = {"num_estimates": num_estimates, "consent_threshold": consent_threshold,
              "model_class": model_class, "model_type": model_class, "model_params.C": models.DEFAULT_C,
              "model_params.class_weight": "balanced",
              "data_processing_params.ngram_range": "(1, 2)",
              "data_processing_params.min_df": text.DEFAULT_MIN_DF,
              "data_processing_params.max_features": text.DEFAULT_MAX_FEATURES}
    if model_class == "svc":
        params["model_params.kernel"] = "rbf"
    return params


def _new_row(num_estimates: int, consent_threshold: float, model_class: str, start: datetime.datetime) -> dict:
    return {"run_name": run_name(model_class, num_estimates, consent_threshold), "model_class": model_class,
            "num_estimates": num_estimates, "consent_threshold": float(consent_threshold),
            "status": "FAILED", "metrics": {}, "model": None, "start": start,
            "params": _run_params(num_estimates, consent_threshold, model_class)}


def _fit_all(inputs: list[models.ClassifierInput]) -> list:
    """Fitted models, all in the same passes; if that fails, one by one, with an error in place of those that can't be."""
    try:
        return list(models.fit_classifiers(inputs))
    except Exception as exc:
        log.warning("fitting %s models together failed, fitting each alone: %s", len(inputs), exc)
    found = []
    for given in inputs:
        try:
            found += models.fit_classifiers([given])
        except Exception as exc:
            found.append(exc)
    return found


def train_settings(table: TrainingTable, settings: list[tuple[int, float, str]], seed: int = 42,
                   parallel_jobs: int = 8) -> list[dict]:
    """Runs of the given (votes, agreement, class) settings; nothing is recorded.

    Classes of the same votes and agreement share split and vocabulary, and all models are
    fitted in the same passes over the data.  Each row holds its result and fitted model (None
    when the run failed: empty training set, unknown class or a failed fit).  Runs start in the
    order of the settings.
    """
    start = tracking.utc_now()
    rows = {s: _new_row(*s, start + datetime.timedelta(microseconds=i)) for i, s in enumerate(settings)}
    groups: dict[tuple, list[str]] = {}
    for n, t, kind in rows:
        groups.setdefault((n, t), []).append(kind)

    def prepare(item):
        (n, t), classes = item
        try:
            labels = training_labels(table, n, t, missing_votes="one")
            if labels.limit(1).count() == 0:
                raise ValueError("empty training set")
            parts, inputs = _classifier_inputs(table, labels, classes, seed)
            return [((n, t, kind), parts, given) for kind, given in inputs.items()]
        except Exception as exc:
            return [((n, t, kind), None, exc) for kind in classes]

    def finish(item):
        setting, parts, model = item
        try:
            if isinstance(model, Exception):
                raise model
            result = _evaluate(model, table, parts)
            rows[setting].update(result)
            rows[setting].update({"status": "FINISHED", "metrics": result, "model": model})
        except Exception as exc:
            log.warning("run %s failed: %s", rows[setting]["run_name"], exc)
        rows[setting]["end"] = tracking.utc_now()

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        prepared = [item for found in pool.map(prepare, groups.items()) for item in found]
        ready = [item for item in prepared if not isinstance(item[2], Exception)]
        fitted = iter(_fit_all([given for _, _, given in ready]))
        list(pool.map(finish, [(s, parts, given if isinstance(given, Exception) else next(fitted))
                               for s, parts, given in prepared]))
    return [rows[s] for s in settings]


def train_run(table: TrainingTable, num_estimates: int, consent_threshold: float, model_class: str,
              seed: int = 42) -> dict:
    """Filter, split, fit and evaluate one setting and class; nothing is recorded."""
    return train_settings(table, [(num_estimates, consent_threshold, model_class)], seed)[0]


def record_runs(spark: SparkSession, rows: list[dict], base_dir: str | None, experiment: str = EXPERIMENT,
                appended_dir: str | None = None) -> None:
    """Append the runs with their parameters and metrics, save each fitted
    model and append it as a new version of ``model-<class>`` (versions
    rise in run order); one append per table."""
    appended_dir = appended_dir or registry_dir(spark)
    runs, versions = [], []
    for row in rows:
        row["run_id"] = tracking.new_run_id()
        runs.append((row["run_id"], experiment, row["run_name"], row["params"], row["metrics"],
                     row["status"], row["start"], row["end"]))
        if row["model"] is not None:
            name = f"model-{row['model_class']}"
            version = tracking.claim_version(spark, base_dir, name, appended_dir)
            path = row["model"].save(tracking.model_path(spark, name, version, appended_dir))
            versions.append((name, version, row["run_id"], path))
    tracking.record_run_batch(spark, runs, appended_dir)
    tracking.record_versions(spark, versions, appended_dir)


def run_experiment(spark: SparkSession, table: TrainingTable, num_estimates: int, consent_threshold: float,
                   model_class: str, base_dir: str | None = None, experiment: str = EXPERIMENT,
                   appended_dir: str | None = None, seed: int = 42) -> dict:
    """One sweep run: filter, split, fit, evaluate and record; no refit.

    The run, its parameters and metrics are appended to the registry and
    the model is saved as a new version of ``model-<class>``.  An empty
    training set, an unknown class or a failed fit records a FAILED run.
    """
    row = train_run(table, num_estimates, consent_threshold, model_class, seed)
    record_runs(spark, [row], base_dir, experiment, appended_dir)
    return row


def _run_rows(spark: SparkSession, rows: list[dict], with_status: bool) -> DataFrame:
    cols = RUN_COLUMNS + (["status"] if with_status else [])
    schema = RUN_SCHEMA + (", status string" if with_status else "")
    data = []
    for r in rows:
        finished = r.get("status") == "FINISHED"
        data.append(tuple(r.get(c) if (finished or c in ("run_name", "model_class", "num_estimates",
                                                        "consent_threshold", "status")) else None
                          for c in cols))
    return spark.createDataFrame(data, schema)


def bot_experiment(spark: SparkSession, base_dir: str, num_estimates: int = 1,
                   consent_threshold: float = 0.8, model_class: str = "logreg") -> DataFrame:
    """One recorded sweep run; one result row."""
    table = prepare_training_table(spark, base_dir)
    row = run_experiment(spark, table, num_estimates, consent_threshold, model_class, base_dir)
    return _run_rows(spark, [row], with_status=False)


def sweep_settings(limit: int | None = 10):
    grid = [(n, t, c) for n in GRID_NUM_ESTIMATES for t in GRID_CONSENT for c in MODEL_ORDER]
    return grid if limit is None else grid[:limit]


def experiment_sweep(spark: SparkSession, base_dir: str, limit: int | None = 10,
                     parallel_runs: int = 8, appended_dir: str | None = None,
                     registry_base: str | None = "") -> DataFrame:
    """The first ``limit`` grid settings (all fifty with ``None``) as runs
    over one prepared training table; a failed run does not stop the rest.

    All models are fitted in the same passes; what comes before and after is run from
    ``parallel_runs`` threads.  The runs are recorded together once all have ended, on top of
    the registry tables in ``registry_base`` (by default those of the dataset folder; None for a
    registry of its own).
    """
    table = prepare_training_table(spark, base_dir)
    rows = train_settings(table, sweep_settings(limit), parallel_jobs=parallel_runs)
    record_runs(spark, rows, base_dir if registry_base == "" else registry_base, appended_dir=appended_dir)
    return _run_rows(spark, rows, with_status=True)


def experiment_full_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment_sweep(spark, base_dir, limit=None)


def test_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    chat = read_table(spark, base_dir, "chat_messages")
    return text.message_terms(dialogs.text_messages(chat, "test"), copies=True)


def score_index(model: models.BotModel, test_index: DataFrame, terms: DataFrame) -> DataFrame:
    """(ID, is_bot): the model's probability for every test index row; a
    participant without messages is scored as the empty document."""
    keys = test_index.select(*PARTICIPANT_KEY).distinct()
    scores = model.score_terms(keys, terms)
    return test_index.join(scores, PARTICIPANT_KEY, "left").select(
        F.col("ID").cast("bigint").alias("ID"), F.col("is_bot_probability").alias("is_bot"))


def submit_test_index(spark: SparkSession, base_dir: str, model: models.BotModel, path: str) -> DataFrame:
    """Score the test index, write the submission CSV to ``path`` and read it back."""
    submission = score_index(model, read_table(spark, base_dir, "test_index"), test_terms(spark, base_dir))
    write_submission(submission, path)
    return spark.read.schema("ID bigint, is_bot double").option("header", "true").csv(path)


def fit_and_submit(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                   appended_dir: str | None = None) -> DataFrame:
    """Fit on the train part, record train and validation metrics, refit on
    all labelled rows, score the test index and write the submission CSV.

    The refitted model is saved and registered as a version of ``model``.
    """
    start = tracking.utc_now()
    appended_dir = appended_dir or registry_dir(spark)
    table = prepare_training_table(spark, base_dir)
    labels = models.cut_lineage(training_labels(table, 1, 0.8, missing_votes="pass"))
    _, result = fit_and_evaluate(table, labels, "logreg")
    model = models.fit_bot_model(training_documents(table), labels, "logreg", matched=True)
    params = {"num_estimates": 1, "consent_threshold": 0.8, "model_type": "logreg",
              "model_params.C": models.DEFAULT_C, "model_params.class_weight": "balanced"}
    run_id = tracking.record_run(spark, "bot-single", "tfidf_logreg", params, result, "FINISHED",
                                 start, tracking.utc_now(), appended_dir)
    tracking.register_model(spark, model, "model", run_id, base_dir, appended_dir)
    return submit_test_index(spark, base_dir, model, f"{output_dir or fresh_path(spark, 'submissions')}/submission.csv")


def fit_default_model(spark: SparkSession, base_dir: str, model_class: str = "logreg") -> models.BotModel:
    """The class-balanced model fitted on all default training documents."""
    table = prepare_training_table(spark, base_dir)
    return models.fit_bot_model(training_documents(table), training_labels(table), model_class, matched=True)


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term, coefficient) of the logistic model over all training
    documents, plus the intercept as the row with a NULL term."""
    model = fit_default_model(spark, base_dir, "logreg")
    coef = model.vocabulary.select("term", "term_index").join(model.coefficients(), "term_index") \
        .select("term", "coefficient")
    intercept = spark.createDataFrame([(None, model.intercept)], "term string, coefficient double")
    return coef.unionByName(intercept)


def kernel_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The RBF-kernel model fitted on all training documents, and its bot
    probability for each of them."""
    table = prepare_training_table(spark, base_dir)
    labels = training_labels(table)
    documents = training_documents(table)
    model = models.fit_bot_model(documents, labels, "svc", matched=True)
    return model.score_terms(labels, documents).join(labels, PARTICIPANT_KEY).select(
        *PARTICIPANT_KEY, "is_bot", "is_bot_probability")


def score_participants(spark: SparkSession, base_dir: str, model: models.BotModel | None = None) -> DataFrame:
    """Every participant document's bot probability and thresholded label."""
    model = model or fit_default_model(spark, base_dir)
    chat = read_table(spark, base_dir, "chat_messages")
    msgs = dialogs.text_messages(chat)
    keys = msgs.groupBy(*PARTICIPANT_KEY).agg(F.max("split").alias("split"))
    scores = model.score_terms(keys, text.message_terms(msgs, copies=True))
    scored = keys.join(scores, PARTICIPANT_KEY).select(*PARTICIPANT_KEY, "split", "is_bot_probability")
    return metrics.apply_threshold(scored)


def score_test_index(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Score the test index with the saved model in ``model_dir`` (by
    default a freshly fitted and saved model) and write the submission."""
    if model_dir is None:
        model_dir = fit_default_model(spark, base_dir).save(fresh_path(spark, "models"))
    return submit_test_index(spark, base_dir, models.BotModel.load(spark, model_dir),
                             f"{output_dir or fresh_path(spark, 'submissions')}/scored_test_index.csv")


def suspect_labels(spark: SparkSession, base_dir: str, folds: int = label_review.DEFAULT_FOLDS,
                   seed: int = 42) -> DataFrame:
    """Labelled train participants with the verdict of a model trained without
    their dialog's fold; ``suspect`` marks labels that should be voted on again."""
    table = prepare_training_table(spark, base_dir)
    labels = table.labels.select(*PARTICIPANT_KEY, "is_bot", "num_estimates", "consent")
    return label_review.suspect_labels(labels, table.documents, folds, seed, matched=True)


def text_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dialog_id, participant_index, term, count) of every participant document."""
    chat = read_table(spark, base_dir, "chat_messages")
    return text.message_term_counts(dialogs.text_messages(chat), copies=True)


def _default_vocabulary(spark: SparkSession, base_dir: str):
    chat = read_table(spark, base_dir, "chat_messages")
    labels = models.cut_lineage(dialogs.consensus_filter(
        dialogs.labelled_speakers(chat, read_table(spark, base_dir, "participant_labels"))).select(*PARTICIPANT_KEY))
    # The terms are read once, so they are neither stored nor shuffled before they are counted.
    terms = text.message_terms(dialogs.text_messages(chat, "train"), copies=True).join(labels, PARTICIPANT_KEY, "left_semi")
    return text.fit_vocabulary(text.term_rows(terms), labels.count())


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF vocabulary of the default training documents."""
    return _default_vocabulary(spark, base_dir)


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form TF-IDF of every participant document over the vocabulary."""
    vocab = models.cut_lineage(_default_vocabulary(spark, base_dir))
    chat = read_table(spark, base_dir, "chat_messages")
    return text.tfidf_long(text.message_terms(dialogs.text_messages(chat), copies=True), vocab)


def split_training_documents(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Default training documents with their exact stratified split."""
    docs = dialogs.training_documents(
        dialogs.participant_documents(dialogs.distinct_messages(read_table(spark, base_dir, "chat_messages"),
                                                                "train", dialogs.TEXT_COLUMNS)),
        dialogs.consensus_filter(dialogs.clean_labels(read_table(spark, base_dir, "participant_labels"))))
    return split.stratified_split(docs.select(*PARTICIPANT_KEY, "is_bot"), PARTICIPANT_KEY, "is_bot", seed)
