"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. Both classifiers are trained on the labelled documents in
``sf_dir``, so they are independent of upstream filtering. See the operator docstrings for edge cases; in short,
documents without text fail the quality stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from feedwright.llm import jobs
from feedwright.llm.columns import unique_column_name
from feedwright.llm.corpus import Corpus
from feedwright.llm.simhash import drop_near_duplicates
from feedwright.scratch import materialize
from feedwright.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below the quality threshold."""
    score_col = unique_column_name(docs, "score")
    scored = jobs.quality_model(Corpus(spark, sf_dir)).score(docs, output=score_col)
    return scored.filter(col(score_col) >= jobs.GOOD_FROM).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a text window that the RNN classifies as toxic."""
    score_col = unique_column_name(docs, "score")
    scored = jobs.toxicity_model(Corpus(spark, sf_dir)).score(docs, output=score_col)
    return scored.filter(col(score_col) < jobs.TOXIC_FROM).drop(score_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    mix_input = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    return jobs.apply_production_mix(mix_input).filter("selected").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and the ``decoded`` text that a model will see."""
    tokens = jobs.load_production_codec().encode(docs, round_trip=True)
    return tokens.drop("packed_ids").withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
