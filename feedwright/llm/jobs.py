"""Jobs that run the operators with production settings on the full tables of a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, sha2, size

from feedwright.llm.bpe import TokenizerCodec
from feedwright.llm.corpus import Corpus, in_fold
from feedwright.llm.language import train_language_id_model
from feedwright.llm.maxent import train_maxent_model
from feedwright.llm.mixing import MarginalTarget, fit_mixture, with_tokens_and_topic
from feedwright.llm.pivots import find_embedding_components
from feedwright.llm.quality import QualityModel, train_quality_model
from feedwright.llm.simhash import find_simhash_components
from feedwright.llm.toxicity import ToxicityModel, train_toxicity_model

# Inclusive score thresholds for classifying a document as high quality and as toxic, respectively.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5
TOKENIZER_FILE = "word_bpe_49k.json"

# Sample 50% of the tokens, downweighting English and the larger sources and topics.
MIX_BUDGET = 0.5
MIX_TARGETS = {
    "source": MarginalTarget(exponent=0.5),
    "lang": MarginalTarget({"en": 0.5}, exponent=0.7),
    "topic": MarginalTarget(exponent=0.9),
}


def quality_model(corpus: Corpus) -> QualityModel:
    """Train the quality classifier on 80% of the labels."""
    return train_quality_model(
        corpus.documents(), corpus.labels().filter(~in_fold(0, 5))
    )


def toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Train the toxicity classifier on 80% of the labels."""
    return train_toxicity_model(
        corpus.documents(), corpus.labels().filter(~in_fold(0, 5))
    )


def load_production_codec(tokenizer_folder: str | None = None) -> TokenizerCodec:
    """Load the tokenizer from ``tokenizer_folder``, falling back to the TOKENIZER_DIR environment variable."""
    return TokenizerCodec.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def apply_production_mix(documents_df: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``topic``, the sampling ``probability`` and a ``selected`` flag to each document."""
    annotated_df = with_tokens_and_topic(documents_df)
    return fit_mixture(annotated_df, MIX_TARGETS, MIX_BUDGET).draw(annotated_df)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under MaxEnt and unigram models trained on 80% of the documents."""
    documents_df = (
        Corpus(spark, folder)
        .documents()
        .select("doc_id", in_fold(1, 5).alias("held_out"), "text")
    )
    model = train_maxent_model(documents_df.filter("NOT held_out"))
    scored_df = model.score(documents_df).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    corpus = Corpus(spark, folder)
    return _select_predictions(
        toxicity_model(corpus).score(corpus.documents()), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    corpus = Corpus(spark, folder)
    return _select_predictions(
        quality_model(corpus).score(corpus.documents()), GOOD_FROM
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents_df = (
        Corpus(spark, folder).documents().withColumn("held_out", in_fold(1, 3))
    )
    model = train_language_id_model(documents_df.filter("NOT held_out"))
    return model.predict(documents_df).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking at Hamming distance <= 3."""
    components_df = find_simhash_components(Corpus(spark, folder).documents())
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, connected component and keep flag."""
    return find_embedding_components(Corpus(spark, folder).embeddings())


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 checksums of its token IDs and decoded text."""
    documents_df = Corpus(spark, folder).documents().select("doc_id", "text")
    encoded_df = load_production_codec(tokenizer_folder).encode(
        documents_df, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the production source/language/topic mix."""
    mixed_df = apply_production_mix(Corpus(spark, folder).documents())
    return mixed_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )
