"""Prepare the table ``documents`` for training: five stages, each stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.exact_dedup import drop_exact
from tallyspark.llm.mixing import mix_stage
from tallyspark.llm.near_dedup import drop_near
from tallyspark.llm.piece_codec import encode_stage
from tallyspark.llm.quality import keep_good
from tallyspark.llm.storage import stored

#: Name and function of (spark, documents, folder of the tables) of each stage.
STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact),
    ("near duplicates", drop_near),
    ("language mix", mix_stage),
    ("token ids", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that stay, as often as their language needs, as token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
