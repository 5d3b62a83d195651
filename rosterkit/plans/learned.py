"""Learning a roster file's type from its header and first lines.

Files with a typed submission record train a multinomial logistic regression
(Spark ML) over hashed tokens: the file's normalised header names and the
shapes of the fields on its first data lines (digits as ``9``, letter runs as
``a``).  The model then types the files whose record lacks a type or that
have no record.  Training and scoring are distributed; one row per file
reaches the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.text import split_delimited
from rosterkit.operators.enrich import latest_requests
from rosterkit.session import read_table
from rosterkit.sources.ingest import FILE_KEY, header_names

SAMPLE_LINES = 3


def file_tokens(lines: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """One row per file: ``tokens`` from its header names and the field shapes of its first data lines."""
    head = lines.where(F.col("line_no") == 1).select(
        *FILE_KEY, F.transform(header_names(F.col("line")), lambda n: F.concat(F.lit("h:"), n)).alias("head"))
    body = lines.where((F.col("line_no") > 1) & (F.col("line_no") <= 1 + sample_lines) & (F.col("line") != ""))
    shapes = body.select(*FILE_KEY, F.transform(
        split_delimited(F.col("line")),
        lambda f, i: F.concat(F.lit("v"), i.cast("string"), F.lit(":"),
                              F.regexp_replace(F.regexp_replace(F.coalesce(f, F.lit("")), "[0-9]", "9"),
                                               "[A-Za-z]+", "a"))).alias("shape"))
    shapes = shapes.groupBy(*FILE_KEY).agg(F.array_distinct(F.flatten(F.collect_list("shape"))).alias("body"))
    joined = head.join(shapes, list(FILE_KEY), "left")
    return joined.select(*FILE_KEY, F.concat(F.col("head"), F.coalesce(F.col("body"), F.array().cast("array<string>")))
                         .alias("tokens"))


def labelled_files(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Files with tokens and the type of their latest submission record (NULL if none)."""
    latest = latest_requests(requests).select(F.col("file_name"), F.lower("roster_type").alias("roster_type"))
    files = file_tokens(lines).withColumn("file_name", F.substring_index(F.col("file_path"), "/", -1))
    return files.join(latest, "file_name", "left").drop("file_name")


def train_type_model(train: DataFrame, features: int = 1 << 12) -> PipelineModel:
    """Fit hashing and logistic regression on files with a known type.

    The label indexer is fitted on its own, so scoring needs no label column.
    """
    idx_model = StringIndexer(inputCol="roster_type", outputCol="label", handleInvalid="skip").fit(train)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=features, binary=True)
    lr = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    fitted = Pipeline(stages=[hashing, lr]).fit(idx_model.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=idx_model.labels)
    return PipelineModel(stages=[*fitted.stages, back])


def predict_types(model: PipelineModel, files: DataFrame) -> DataFrame:
    scored = model.transform(files)
    return scored.select(*FILE_KEY, "roster_type", "predicted_type",
                         F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def layout_classifier_learned(spark: SparkSession, root: str) -> DataFrame:
    """Predicted type of every file lacking a typed submission record.

    With fewer than two types among the typed files there is nothing to learn:
    the one type seen (or none) is predicted.
    """
    files = labelled_files(read_table(spark, root, "roster_lines"), read_table(spark, root, "roster_requests"))
    known = files.where(F.col("roster_type").isNotNull())
    unknown = files.where(F.col("roster_type").isNull())
    types = [r["roster_type"] for r in known.select("roster_type").distinct().limit(2).collect()]
    if len(types) < 2:
        guess = F.lit(types[0] if types else None).cast("string")
        return unknown.select(*FILE_KEY, "roster_type", guess.alias("predicted_type"),
                              F.lit(1.0 if types else None).cast("double").alias("confidence"))
    return predict_types(train_type_model(known), unknown)
