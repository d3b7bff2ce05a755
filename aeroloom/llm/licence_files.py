"""Documents laid out as a source tree, so that the licence scan has paths to work on.

The tables have no paths. Each document becomes a file ``source/lang/folder/name``
with 50 ids to a folder. A document that is short and names a licence becomes the
folder's licence file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.llm import licences


def as_files(docs: DataFrame) -> DataFrame:
    names_one = F.col("text").rlike("(?i)licen[cs]ed? ") & (F.length("text") < 1500)
    name = F.when(names_one, F.concat(F.lit("LICENSE-"), "doc_id")).otherwise(
        F.concat("doc_id", F.lit(".txt")))
    folder = F.floor(F.col("doc_id") / 50).cast("string")
    return docs.select("doc_id", F.concat_ws("/", "source", "lang", folder, name).alias("path"),
                       "text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return licences.scan(spark, as_files(docs))
