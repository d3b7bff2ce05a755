"""Turn raw documents into tokenised training data.

Each stage takes the documents that the one before it kept. Between stages the
documents are written as Parquet to the shared folder, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import fingerprints, lines, mixing, pieces, quality_classifier
from aeroloom.session import run_dir

#: Documents that are at least so likely to be good stay.
MIN_QUALITY = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_classifier.train(docs, labels)
    scored = quality_classifier.score(spark, docs.withColumn("_row", F.struct("*")), model)
    return scored.where(F.col("score") >= MIN_QUALITY).select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occur elsewhere; ``n_chars`` follows the text."""
    left = lines.dedupe_lines(spark, docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    return fingerprints.keep_one(spark, docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    return (mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their texts in ``tokens``."""
    return pieces.encode(spark, docs, pieces.default_model())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the whole ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
