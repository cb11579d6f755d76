"""From raw documents to token files for language-model training.

Low-quality documents go, one document of each near-duplicate group stays,
documents with benchmark passages go, the sources are mixed to their weights,
and the result is written as token files. Each stage works on what the one
before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.decontamination import drop_contaminated
from stratus.llm.mixing import mix_documents
from stratus.llm.ngram_join import drop_near_duplicates
from stratus.llm.quality import keep_good_documents, train_quality_model
from stratus.llm.tables import read_corpus_table, write_and_reread
from stratus.llm.token_files import default_tokenizer_file, read_token_files, write_token_files
from stratus.session import scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents until each source has its share of the words."""
    return mix_documents(docs, [5, 2, 1])


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return what they hold."""
    path = scratch_dir(spark, "corpus-tokens")
    write_token_files(docs, path, default_tokenizer_file())
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", filter_quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_reread(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
