"""A toxicity classifier: a bidirectional gated recurrent network that reads every text in overlapping windows.

Each word enters as two vectors, its own and one pooled from those of its character n-grams, so that unseen spellings
and inflections are still recognised. Attention pools a window's states into one score. A text is as toxic as its
worst window, so a short passage is not diluted by a long document. Training uses the same rule, and thus needs
labels only for whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.arrays import (
    to_code_points,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
    mix32,
    sigmoid,
    iter_bounded_batches,
    sorted_distinct,
    split_words,
)
from feedwright.llm.columns import text_or_empty
from feedwright.llm.recurrent import Adam, ForwardPass, Weights, init_weights
from feedwright.llm.samples import LabelledSample, draw_labelled_sample
from feedwright.llm.workers import make_model_udf

WINDOW, STRIDE = 32, 24
NGRAM_ORDERS = (4, 5)
VECTOR_SIZE, HIDDEN_SIZE = 8, 12
WINDOWS_PER_BATCH = 512

MAX_FEATURES, MIN_TEXTS = 2**17, 3
TEXTS_PER_STEP = 32
NETWORK_RATE, VECTOR_RATE = 0.01, 0.5
# Unchecked, one wrongly labelled text could move the vectors of common words far enough to flag a whole language.
MAX_LEARNING_RATE = 0.001
# Before looking, one feature in a thousand is taken to be telling, and then to be fifty times rarer in clean texts.
TELLING_PRIOR, TELLING_LEAK = 1e-3, 0.02

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


class TokenizedBatch:
    """A batch of texts as the network sees it: words without case and ASCII punctuation, in windows.

    ``spellings`` gives each running word its number among the different ones, and ``features`` holds the hashes
    of those words and of their n-grams, each with the number of its word.
    """

    def __init__(self, texts: pa.Array) -> None:
        plain = [
            content.translate(_PUNCTUATION_TO_SPACE)
            for content in texts.cast(pa.binary()).to_pylist()
        ]
        words, lengths = split_words(pa.array(plain, pa.binary()).view(pa.string()))
        encoded = words.dictionary_encode()
        self.spellings = encoded.indices.to_numpy()
        self.different = len(encoded.dictionary)

        points, sizes = to_code_points(pc.utf8_lower(encoded.dictionary))
        placed = mix32(mix32(points) + lengths_to_positions(sizes).astype(np.uint32))
        whole = np.diff(lengths_to_offsets(placed)[lengths_to_offsets(sizes)]).astype(
            np.uint32
        )
        self.features = (whole, np.arange(self.different)), hash_ngrams(
            points, lengths_to_segment_ids(sizes), NGRAM_ORDERS
        )

        # The last window is moved back so that it is full, which leaves padding only in texts shorter than one.
        overhang = np.maximum(lengths - WINDOW, 0)
        self.windows_per_text = np.where(lengths > 0, 1 - (-overhang // STRIDE), 0)
        owners = lengths_to_segment_ids(self.windows_per_text)
        offsets = lengths_to_offsets(lengths)
        self.starts = offsets[owners] + np.minimum(
            lengths_to_positions(self.windows_per_text) * STRIDE, overhang[owners]
        )
        self.ends = offsets[owners + 1]

    def windows(self, which: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each step of some windows, the number of its word and whether it holds one."""
        places = self.starts[which] + np.arange(WINDOW)[:, None]
        ends = self.ends[which]
        return self.spellings[np.minimum(places, ends - 1)], places < ends


@dataclass(frozen=True)
class Embedding:
    """A vector for each known hash. Unknown ones count as zero."""

    hashes: np.ndarray
    vectors: np.ndarray

    @classmethod
    def start(
        cls, per_text: list[np.ndarray], toxic: np.ndarray, chance: np.random.Generator
    ) -> Embedding:
        """Small random vectors for the most widespread of the features that each text has.

        A label says that a text is toxic but not where, which gradients alone need very many texts to find out.
        So the first component starts as the posterior probability that the feature occurs almost only in toxic
        texts, rather than in all alike.
        """
        hashes, texts = np.unique(np.concatenate(per_text), return_counts=True)
        in_toxic = np.concatenate(
            [found for found, label in zip(per_text, toxic) if label]
        )
        hits = np.bincount(
            np.searchsorted(hashes, np.sort(in_toxic)), minlength=len(hashes)
        )
        usual = (hits.sum() + 1) / (texts.sum() + 2)
        telling = 1 - TELLING_LEAK * (1 - usual)
        odds = (
            np.log(TELLING_PRIOR)
            + hits * np.log(telling / usual)
            + (texts - hits) * np.log(TELLING_LEAK)
        )

        kept = np.argsort(-texts, kind="stable")[
            : min(MAX_FEATURES, (texts >= MIN_TEXTS).sum())
        ]
        vectors = chance.normal(0, 0.01, (len(kept), VECTOR_SIZE)).astype(np.float32)
        vectors[:, 0] = sigmoid(odds[kept])
        return cls(hashes[kept], vectors)


class EmbeddingLookup:
    """For each word, the sum of its features' vectors over the root of their number, and the way back for gradients."""

    def __init__(
        self,
        embedding: Embedding,
        hashes: np.ndarray,
        words: np.ndarray,
        different: int,
    ) -> None:
        rows = pc.index_in(hashes, pa.array(embedding.hashes)).fill_null(-1).to_numpy()
        self.table = embedding.vectors
        self.rows = rows[rows >= 0]
        self.words = words[rows >= 0]
        self.scale = (
            np.maximum(np.bincount(words, minlength=different), 1)[:, None] ** -0.5
        )
        sums = [
            np.bincount(self.words, values, different)
            for values in self.table.take(self.rows, axis=0).T
        ]
        self.vectors = (np.column_stack(sums) * self.scale).astype(np.float32)

    def descend(self, gradient: np.ndarray, rate: float) -> None:
        moved = gradient.any(axis=1)[self.words]
        steps = (rate * gradient * self.scale).clip(
            -MAX_LEARNING_RATE, MAX_LEARNING_RATE
        )
        np.subtract.at(self.table, self.rows[moved], steps[self.words[moved]])


@dataclass(frozen=True)
class ToxicityModel:
    """The embeddings of words and of character n-grams, and the network. Together they take at most 10 MB."""

    embeddings: tuple[Embedding, Embedding]
    weights: Weights

    def score(
        self, documents: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability that each text is toxic, from all its windows. Null or no words score 0."""
        probability = make_model_udf(
            documents.sparkSession, ToxicityModel.probabilities, self, "double"
        )
        return documents.withColumn(output, probability(text_or_empty(text)))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in iter_bounded_batches(texts):
            reading, worst = TokenizedBatch(batch), np.full(len(batch), -np.inf)
            vectors = np.hstack([lookup.vectors for lookup in self._lookups(reading)])
            np.maximum.at(
                worst,
                lengths_to_segment_ids(reading.windows_per_text),
                self._window_logits(reading, vectors),
            )
            scores.append(sigmoid(worst))
        return pa.array(np.concatenate(scores))

    def learn(
        self, texts: pa.Array, toxic: np.ndarray, optimizer: Adam, pace: float
    ) -> None:
        """One step down the cross-entropy of each text's worst window. Every text must have a word."""
        reading = TokenizedBatch(texts)
        lookups = self._lookups(reading)
        vectors = np.hstack([lookup.vectors for lookup in lookups])
        by_score = np.lexsort(
            (
                -self._window_logits(reading, vectors),
                lengths_to_segment_ids(reading.windows_per_text),
            )
        )
        words, filled = reading.windows(
            by_score[lengths_to_offsets(reading.windows_per_text)[:-1]]
        )

        worst = ForwardPass(self.weights, vectors[words].mT, filled, for_training=True)
        by_weights, by_inputs = worst.gradients(
            (sigmoid(worst.logits) - toxic) / len(texts)
        )
        optimizer.step(by_weights, pace * NETWORK_RATE)
        by_vectors = np.zeros_like(vectors)
        np.add.at(by_vectors, words, by_inputs.mT)
        for lookup, gradient in zip(lookups, np.hsplit(by_vectors, len(lookups))):
            lookup.descend(gradient, pace * VECTOR_RATE)

    def _lookups(self, reading: TokenizedBatch) -> list[EmbeddingLookup]:
        return [
            EmbeddingLookup(table, *found, reading.different)
            for table, found in zip(self.embeddings, reading.features)
        ]

    def _window_logits(
        self, reading: TokenizedBatch, vectors: np.ndarray
    ) -> np.ndarray:
        logits = np.zeros(len(reading.starts))
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            part = slice(start, start + WINDOWS_PER_BATCH)
            words, filled = reading.windows(part)
            logits[part] = ForwardPass(
                self.weights, vectors.take(words, axis=0).mT, filled
            ).logits
        return logits


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    key: str = "doc_id",
    text: str = "text",
    steps: int = 200,
    max_rows: int = 6000,
    max_bytes: int = 20 * 2**20,
) -> ToxicityModel:
    """Learn from a sample of at most ``max_rows`` texts and ``max_bytes``, labelled 1 for toxic and 0 for clean.

    Without examples of both, every text gets the share of toxic labels, counted as if one more were clean.
    """
    sample = draw_labelled_sample(
        documents,
        labels,
        label,
        key=key,
        text=text,
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    return fit_toxicity_model(sample, steps)


def fit_toxicity_model(sample: LabelledSample, steps: int) -> ToxicityModel:
    """Each step takes as many toxic texts as clean ones, so a missed text weighs more than a false alarm."""
    chance = np.random.default_rng(0)
    weights = init_weights(2 * VECTOR_SIZE, HIDDEN_SIZE, chance)
    readings = (
        TokenizedBatch(sample.texts.slice(row, 1)) for row in range(len(sample.texts))
    )
    features = [
        [sorted_distinct(hashes) for hashes, _ in reading.features]
        for reading in readings
    ]
    toxic = sample.labels == 1
    worded = np.array([len(words) > 0 for words, _ in features], bool)
    classes = np.flatnonzero(worded & toxic), np.flatnonzero(worded & ~toxic)
    if not all(map(len, classes)):
        weights["offset"] += np.log(
            (sample.population.get(1, 0) + 0.5) / (sample.population.get(0, 0) + 1.5)
        )
        empty = Embedding(
            np.zeros(0, np.uint32), np.zeros((0, VECTOR_SIZE), np.float32)
        )
        return ToxicityModel((empty, empty), weights)

    model = ToxicityModel(
        tuple(Embedding.start(list(kind), toxic, chance) for kind in zip(*features)),
        weights,
    )
    optimizer = Adam(weights)
    for step in range(steps):
        rows = np.concatenate(
            [chance.choice(members, TEXTS_PER_STEP // 2) for members in classes]
        )
        model.learn(
            sample.texts.take(rows),
            toxic[rows],
            optimizer,
            pace=min(1, 2 * (1 - step / steps)),
        )
    return model
