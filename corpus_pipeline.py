"""From a table of raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns those
that it keeps, with the columns of ``documents``; the last returns the pieces
of the packed sequences.  Between stages the documents are written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.contamination import drop_contaminated
from lakegate.llm.packing import pack, read_tokenizer
from lakegate.llm.quality_rules import keep_good_documents
from lakegate.llm.repeats import remove_repeats
from lakegate.llm.simhash import keep_one_of_each_group
from lakegate.llm.stored import corpus, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within three bits."""
    return keep_one_of_each_group(docs, shingle=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which
    nothing is left."""
    left = remove_repeats(docs, counts="__repeats")
    return (left.where("__repeats.n_removed = 0 or __repeats.n_removed < __repeats.n_words").drop("__repeats")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, corpus(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
