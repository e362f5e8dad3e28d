"""Prepare a document collection for training, in five stages.

Each stage reads what the one before kept, and each is one operator of
``phasewise.llm``.  ``run`` writes the result of every stage as Parquet under
``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm import byte_pairs, mixing, near_duplicates, repeated_passages, toxicity
from phasewise.llm.frames import saved, table

TOXIC_SCORE = 0.3
REPETITION = 1.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the threshold or have no evidence against them; all labels are learned from."""
    index = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, index).where(F.col("toxicity.score") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one of rows given twice; rows without an id stay."""
    joined = saved(near_duplicates.near_duplicate_join(docs), "near-classes")
    told = (joined.where("doc_id is not null").groupBy("doc_id", "text_hash")
            .agg(F.max("keeper").alias("keeper"), F.count("*").alias("given")).where("not keeper or given > 1"))
    same = (docs["doc_id"] == told["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == told["text_hash"])
    repeated = docs.join(told.where("keeper"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(told, same, "left_anti").unionByName(repeated)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of over 50 words, or of 400 bytes, that occur more than once; a null text stays null."""
    found = repeated_passages.remove_repeated_passages(docs, words=repeated_passages.PASSAGE_WORDS)
    return (found.withColumn("text", repeated_passages.remaining_text())
            .withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources up to one and a half times as often as the largest; every document stays at least once."""
    drawn = mixing.mix_sources(docs, repetition=REPETITION).groupBy("doc_id").agg(F.max("epoch").alias("last"))
    return (docs.join(drawn, "doc_id", "left")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0))))).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, by the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return byte_pairs.encode(docs, ranks, keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
