"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, root) and returns a DataFrame.  ``run`` writes the
result of each stage as Parquet in the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import byte_bpe, decontaminate, personal_data, similarity_join, toxicity
from thermolake.llm.graph import Workspace, light, stored
from thermolake.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn insults from the labelled documents, and drop what scores 0.7 or more."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.reject_toxic(docs, model, threshold=0.7)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest id in each group whose five-word runs overlap by four fifths."""
    found = similarity_join.jaccard_join(docs, n=5, num=80, den=100)
    copies = Workspace(spark, "corpus_copies").store(found.where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return docs.join(light(copies), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark text."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), n=10)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal details in the texts, and count characters anew."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.default_ranks()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"{folder}/{i}")
    return docs
