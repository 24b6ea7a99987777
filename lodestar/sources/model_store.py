"""Storage of the text model: a versioned folder holding ``classes``, ``terms`` and ``batches``.

Training writes version 1 and fails if the folder exists.  Folding in new
documents writes the next version; ``batches`` lists the documents batches
already folded in, so applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lodestar import fs
from lodestar.operators.bayes import TextModel, class_term_counts, merge_models
from lodestar.sources import versioned


def save_model(spark: SparkSession, model: TextModel, path: str, batch_id: str = "initial") -> None:
    if fs.exists(spark, path):
        raise FileExistsError(path)
    batches = spark.createDataFrame([(batch_id,)], "batch_id string")
    versioned.commit_version(spark, path, {
        "classes": model.classes.select("label", "n_docs"),
        "terms": model.terms.select("label", "word", "doc_freq", "p"),
        "batches": batches}, version=1)


def load_model(spark: SparkSession, path: str) -> TextModel:
    version = versioned.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed model under {path}")
    # both parts from one version, whatever is committed in between
    classes, terms = (spark.read.parquet(f"{versioned.version_dir(path, version)}/{part}") for part in ("classes", "terms"))
    return TextModel(classes, terms)


def put_into_service(spark: SparkSession, candidate_path: str, served_path: str) -> None:
    """Make the model saved at ``candidate_path`` the one that :func:`load_model` gives for ``served_path``.

    The candidate becomes the next version of the served model.  A single marker file, written last, puts it
    in force, so a reader gets the old model or the new one as a whole.  Models loaded before stay readable.
    """
    version = versioned.latest_version(spark, candidate_path)
    if version is None:
        raise FileNotFoundError(f"no committed model under {candidate_path}")
    folder = versioned.version_dir(candidate_path, version)
    versioned.commit_version(spark, served_path, {
        part: spark.read.parquet(f"{folder}/{part}") for part in ("classes", "terms", "batches")})


def applied_batches(spark: SparkSession, path: str) -> set[str]:
    b = versioned.read_latest(spark, path, "batches")
    return set() if b is None else {r["batch_id"] for r in b.collect()}


def update_model(spark: SparkSession, path: str, new_docs, batch_id: str) -> TextModel:
    """Fold the documents ``new_docs`` (label, words) into the saved model as batch ``batch_id``.

    The counts are added and ``p`` recomputed; the result equals training on all
    documents at once.  A batch already applied leaves the model unchanged.
    """
    if batch_id in applied_batches(spark, path):
        return load_model(spark, path)
    old = load_model(spark, path)
    merged = merge_models(old, *class_term_counts(new_docs))
    batches = versioned.read_latest(spark, path, "batches").unionByName(
        spark.createDataFrame([(batch_id,)], "batch_id string"))
    versioned.commit_version(spark, path, {
        "classes": merged.classes, "terms": merged.terms, "batches": batches.select(F.col("batch_id"))})
    return load_model(spark, path)
