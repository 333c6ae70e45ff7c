"""Prepare a document corpus for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps;
``root`` is the folder of the input tables. Between stages the documents are
written to shared storage, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.bpe import read_tokenizer, tokenised
from ecoframe.llm.common import documents, stored, with_row_numbers
from ecoframe.llm.decontamination import benchmark_hits, without_spans
from ecoframe.llm.jaccard import similarity_groups
from ecoframe.llm.language import identified, train_text_model
from ecoframe.llm.line_dedup import without_repeated_passages
from ecoframe.sources.tables import read_input

#: Column that numbers the rows inside a stage, as ids may be repeated or null.
ROW = "__row"


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    rows = with_row_numbers(docs, ROW)
    found = identified(rows, train_text_model(docs), id_col=ROW, declared_col="lang", address_col="source")
    return rows.join(found.where("not accepted").select(ROW), ROW, "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents that have nothing else."""
    kept = without_repeated_passages(docs).where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = with_row_numbers(docs, ROW)
    groups = similarity_groups(rows, id_col=ROW)
    return rows.join(groups.where(f"{ROW} <> component_id").select(ROW), ROW, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of the benchmark out of the text."""
    found = stored(benchmark_hits(docs, read_input(spark, root, "benchmark")), "benchmark-hits")
    clean = found.withColumn("text", without_spans("text", "found_spans"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each remaining document."""
    return stored(tokenised(docs, read_tokenizer()).select("doc_id", "ids", F.size("ids").alias("n_tokens")), "tokens")


STAGES = [
    ("language", known_language),
    ("passages", new_passages),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
