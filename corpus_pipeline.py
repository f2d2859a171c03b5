"""From raw documents to training batches.

Toxic documents go, one document of each group of near-duplicates stays, documents that
hold benchmark questions go, secrets are masked, and what is left is packed into batches.
Each stage reads the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, near_duplicates, packing, secrets, toxicity
from ledgerlake.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the stored labels, doesn't reject."""
    field = toxicity.fit_toxicity(toxicity.labelled_documents(spark, sf_dir))
    return toxicity.score_toxicity(docs.withColumn("__columns", F.struct(*docs.columns)).select("__columns", "text"), field).where("predicted = 0").select("__columns.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates; rows that repeat an id are one document."""
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a question of the stored benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    gone = decontamination.benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` counted anew where that changed the text."""
    rows = docs.select(F.struct(*docs.columns).alias("__columns"), "text")
    masked = secrets.mask_secrets(rows, secrets.fit_secret_forest(secrets.seed_findings(docs)))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("__columns.n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*[changed.get(c, F.col("__columns")[c]).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the training batches."""
    return packing.pack(packing.token_counts(docs, packing.default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
