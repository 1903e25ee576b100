"""A hashed maximum-entropy language model with a class-factored softmax.

Words are grouped by frequency into a hierarchy of classes (Goodman, "Classes for fast maximum entropy training",
2001). A word's probability is the product of a few small softmaxes, one per class on the path from the root to the
word. The logits of each are initialized from the smoothed unigram probabilities (the priors), and every n-gram and
skip-gram feature of the context adds one row of a hashed weight table to them. With zero weights the model is
therefore exactly the unigram model, which is also reported as the baseline.

The most frequent words form the vocabulary and are grouped by frequency. All other (rare) words are hashed to the
leaves of a subclass tree under one extra class; the features predict the path through that tree too. Words that
collide in a leaf split its probability by their counts, which are kept in a table and joined in at scoring time. In a
context, every word keeps its own identity.

The subclasses grow with the number of distinct words and the weights with the number of training tokens. A small
model is a single broadcast matrix. A larger one is partitioned into blocks of bounded size, and each token is shuffled
to the block that holds all of its weights: a token takes about ten bytes, while its rows would take several hundred.
The previous word determines the block, so skip-gram features are learned separately for each group of previous words.
A rare word is also sent to the block of its leaf, which holds its count too, avoiding a join with one row per word.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby, islice, pairwise, product
from operator import iadd, imul, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedwright.llm.arrays import (
    concat_aligned,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
    mod_uint64,
    split_words,
)
from feedwright.llm.columns import unique_column_name, text_or_empty
from feedwright.llm.shards import (
    MESSAGE_SCHEMA,
    SHARD_ROWS,
    SHARD_SCHEMA,
    BlockMessage,
    apply_deltas,
    messages_to_batch,
    iter_shard_slices,
    group_indices,
    map_blocks,
    pack_arrays,
    unpacked,
    make_update_dtype,
    encode_updates,
    average_updates,
)
from feedwright.llm.storage import materialize_and_cleanup, materialize_with_metrics
from feedwright.llm.workers import map_batches, make_model_udf

SMOOTHING = 0.5
CLASS_BITS = 3
CLASS_SIZE = 2**CLASS_BITS
# Lookback distances of each feature's tokens: a bigram, a trigram, and bigrams that skip one and two tokens.
CONTEXT_FEATURES = ((1,), (1, 2), (2,), (3,))
MAX_VOCAB_WORD_LENGTH = 64
TOKENS_PER_STEP, RUN_LENGTH = 4096, 16
LEARNING_RATE, DAMPING = 0.25, 0.25
MAX_LOGIT = 30
# Pseudo-count added to every row's visits, so that a context seen only once barely changes its weights.
PRIOR_VISITS = 50
# Weight rows per feature, in addition to those that scale with the number of training tokens.
BASE_ROWS = 2**15
# Priors of the top six subclass levels are replicated to every block. Each subtree below them is in a single block.
UPPER_SUBCLASSES = (CLASS_SIZE**6 - 1) // (CLASS_SIZE - 1)
# A block that receives more tokens than this is split across tasks. Such blocks are detected by sampling the texts.
TOKENS_PER_TASK, SAMPLED_SHARE = 2**24, 0.01
TOKENS_PER_BATCH, TEXTS_PER_GROUP = 2**18, 2**12
# Chunk sizes for vocabulary lookups and for scoring. Neither affects the results.
BATCHES_PER_SEARCH, TOKENS_PER_LOOKUP = 4, 2**13
# Texts are scored in this many waves, so only one wave's tokens are on disk at a time.
SCORING_WAVES = 3

# The end-of-sequence token is the empty string, which cannot occur as a word in any text.
EOS_TOKEN = ""
_RARE, _END, _START = 0, 1, 2**32 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Message kinds, in the order a block must receive them.
_SHARES, _WEIGHTS, _UPPER_TOKENS, _COUNTS, _LOWER_TOKENS = range(5)
_CHANGE = make_update_dtype(np.float16, CLASS_SIZE)
_SHARE = make_update_dtype(np.float32, CLASS_SIZE)
_ROW_DTYPE = np.dtype((np.void, CLASS_SIZE * np.dtype(np.float32).itemsize))
_SCORE_SUM_FIELDS = "tokens bigint, known bigint, evidence double, gain double"
_SCORE_STATS_SCHEMA = (
    f"struct<{_SCORE_SUM_FIELDS}, rare_words array<struct<word string, gain float>>>"
)
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
TokenizedTexts = tuple[np.ndarray, np.ndarray, pa.Array]


@dataclass(frozen=True)
class WordClasses:
    """A class tree over symbols: 0 represents all rare words, and the rest represent ``words``, starting with EOS.

    Nodes are numbered symbols first, then classes. Each node occupies ``slot`` in class ``parent``, and ``shares``
    holds the unigram priors of each class's slots. The last class is the root.
    """

    words: pa.Array
    counts: np.ndarray
    parent: np.ndarray
    slot: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(
        cls, words: pa.Array, counts: np.ndarray, rare_mass: float
    ) -> WordClasses:
        """Build a Huffman tree, merging the least frequent nodes first so frequent words need the fewest softmaxes."""
        masses = [rare_mass, *(counts + SMOOTHING).tolist()]
        num_classes = -(-(len(masses) - 1) // (CLASS_SIZE - 1))
        parent, slot = np.zeros((2, len(masses) + num_classes), np.int32)
        priors = np.zeros((num_classes, CLASS_SIZE), np.float32)
        heap = sorted(zip(masses, range(len(masses))))
        for class_id in range(num_classes):
            size = (len(heap) - 2) % (CLASS_SIZE - 1) + 2
            weights, children = map(
                np.array, zip(*(heapq.heappop(heap) for _ in range(size)))
            )
            parent[children], slot[children], priors[class_id, :size] = (
                class_id,
                np.arange(size),
                weights / weights.sum(),
            )
            heapq.heappush(heap, (float(weights.sum()), len(masses) + class_id))
        return cls(words, np.concatenate([[0], counts]), parent, slot, priors)

    def read(self, batches: Iterable[pa.Array]) -> list[TokenizedTexts]:
        """Tokenize each batch of texts, returning its symbols, the word count of each text, and its rare words."""
        tokenized = [split_words(pc.ascii_lower(texts)) for texts in batches]
        # Look up all batches at once, since every lookup rebuilds the vocabulary index.
        all_symbols = (
            pc.index_in(pa.chunked_array([words for words, _ in tokenized]), self.words)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        batch_symbols = np.split(
            all_symbols,
            lengths_to_offsets([len(words) for words, _ in tokenized])[1:-1],
        )
        return [
            (symbols, lengths, words.filter(symbols == _RARE))
            for symbols, (words, lengths) in zip(batch_symbols, tokenized)
        ]

    @cached_property
    def ways(self) -> np.ndarray:
        """The leaf-to-root path of each symbol, as class IDs with the slot in the low bits, padded with -1."""
        nodes, levels = np.arange(len(self.counts)), []
        while (has_parent := nodes < len(self.parent) - 1).any():
            levels.append(
                np.where(
                    has_parent, self.parent[nodes] << CLASS_BITS | self.slot[nodes], -1
                )
            )
            nodes = np.where(has_parent, self.parent[nodes] + len(self.counts), nodes)
        return np.stack(levels, axis=1)

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol position, class and target slot for every softmax on the path to each symbol."""
        levels = _take_rows(self.ways, symbols).T.copy()
        positions = [(level >= 0).nonzero()[0] for level in levels]
        codes = np.concatenate(list(map(_take_rows, levels, positions)), dtype=np.intp)
        return np.concatenate(positions), codes >> CLASS_BITS, codes & (CLASS_SIZE - 1)


class TokenBatch:
    """A batch of texts as flat arrays of symbols and of ``identities``, which also distinguish the rare words."""

    def __init__(
        self,
        texts: pa.Array,
        classes: WordClasses,
        tokenized: TokenizedTexts | None = None,
    ) -> None:
        symbols, lengths, self.rare_words = tokenized or classes.read([texts])[0]
        self.symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], _END)
        self.lengths = lengths + 1
        self.identities = self.symbols.astype(np.uint64)
        self.identities[self.rare] = _hash_words(self.rare_words)

    @cached_property
    def rare(self) -> np.ndarray:
        """The positions of the rare words."""
        return np.flatnonzero(self.symbols == _RARE)

    @cached_property
    def rare_lengths(self) -> np.ndarray:
        """The number of rare words in each text."""
        return np.diff(np.searchsorted(self.rare, lengths_to_offsets(self.lengths)))

    def sums(self, counts: np.ndarray, gains: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each text's unigram statistics from its tokens' training ``counts``, and sum their ``gains``."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return {
            "tokens": self.lengths,
            "known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "evidence": np.add.reduceat(np.log10(counts / SMOOTHING + 1), starts),
            "gain": np.add.reduceat(gains, starts),
        }

    @cached_property
    def earlier(self) -> np.ndarray:
        """The token identities lagged by each lookback distance, padded with a start marker before each text."""
        lagged = np.empty(
            (max(map(max, CONTEXT_FEATURES)), len(self.symbols)), np.uint64
        )
        starts = lengths_to_offsets(self.lengths)[:-1]
        for source, shifted in pairwise([self.identities, *lagged]):
            shifted[1:] = source[:-1]
            shifted[starts] = _START
        return lagged

    @cached_property
    def histories(self) -> list[np.ndarray]:
        """Each feature's context hash at every position, pre-multiplied for the next mixing step."""
        hashes = {(): np.uint64(1)}
        for distances in sorted(
            {
                feature[:end]
                for feature in CONTEXT_FEATURES
                for end in range(1, len(feature) + 1)
            }
        ):
            hashes[distances] = _mix64(
                hashes[distances[:-1]] + self.earlier[distances[-1] - 1]
            )
        return [hashes[feature] * _HASH_MULTIPLIER for feature in CONTEXT_FEATURES]

    def excerpts(
        self,
        text_ids: np.ndarray,
        places: np.ndarray,
        blocks: np.ndarray,
        ranked: bool,
        spelled: bool,
    ) -> Iterator[tuple[int, bytes]]:
        """Serialize the tokens at ``places``, grouped by ``blocks``, with their contexts and ``text_ids``.

        Rare words are sent as hashes. ``ranked`` adds their index among their text's rare words, and ``spelled`` adds
        their strings.
        """
        offsets = lengths_to_offsets(self.lengths)
        ranks = lengths_to_positions(self.rare_lengths)
        ranks = ranks.astype(np.min_scalar_type(ranks.max(initial=0)))
        rare_index_by_position = np.zeros(len(self.symbols), np.int32)
        rare_index_by_position[self.rare] = np.arange(len(self.rare))
        hashes = self.identities.take(self.rare)
        for block, indices in group_indices(blocks):
            positions = places.take(indices)
            lengths = np.diff(np.searchsorted(positions, offsets))
            text_indices = np.flatnonzero(lengths)
            values = np.vstack(
                [
                    self.symbols.take(positions).astype(np.uint64),
                    self.earlier.take(positions, axis=1),
                ]
            )
            rare_indices = rare_index_by_position.take(
                positions.compress(values[0] == _RARE)
            )
            # Symbols compress best when split into byte planes. Hashes are incompressible and are stored separately.
            is_long = values >= 2**24 - 1
            short_values = (values.astype(np.uint32) + 1) * ~is_long
            yield block, pack_arrays(
                np.diff(text_ids.take(text_indices), prepend=0),
                lengths.take(text_indices),
                np.stack(
                    [(short_values >> shift).astype(np.uint8) for shift in (0, 8, 16)]
                ),
                values.compress(is_long.ravel()),
                hashes.take(rare_indices),
                ranks.take(rare_indices) if ranked else ranks[:0],
                self.rare_words.take(rare_indices) if spelled else None,
            )


class InterleavedBatch(TokenBatch):
    """Tokens reordered for training into mini-batches (``steps``), each made of short runs from across the batch."""

    def __init__(self, tokens: TokenBatch) -> None:
        size = len(tokens.symbols)
        num_steps, (num_runs, remainder) = -(-size // TOKENS_PER_STEP), divmod(
            size, RUN_LENGTH
        )
        runs = [np.arange(step, num_runs, num_steps) for step in range(num_steps)]
        order = np.concatenate(runs)
        offsets = lengths_to_offsets(list(map(len, runs))) * RUN_LENGTH
        # Append a trailing partial run to the next step in round-robin order.
        insert_at = offsets[num_runs % num_steps + 1]
        offsets[num_runs % num_steps + 1 :] += remainder

        def interleave(values: np.ndarray) -> np.ndarray:
            reordered = (
                values[: size - remainder]
                .reshape(num_runs, RUN_LENGTH)
                .take(order, axis=0)
                .ravel()
            )
            return np.concatenate(
                [
                    reordered[:insert_at],
                    values[size - remainder :],
                    reordered[insert_at:],
                ]
            )

        self.symbols = interleave(tokens.symbols)
        self.identities = interleave(tokens.identities)
        self.histories = list(map(interleave, tokens.histories))
        self.steps = [np.arange(start, end) for start, end in pairwise(offsets)]


class ExcerptBatch(TokenBatch):
    """Deserialized :meth:`TokenBatch.excerpts` as one batch, with text IDs (``numbers``) and rare-word ``ranks``."""

    def __init__(self, excerpts: list[tuple]) -> None:
        id_deltas, lengths, byte_planes, long_arrays, hashes, ranks, words = zip(
            *excerpts
        )
        decoded = []
        for (low, middle, high), long_values in zip(byte_planes, long_arrays):
            short_values = (high.astype(np.uint32) << 8 | middle) << 8 | low
            decoded.append((short_values - 1).astype(np.uint64))
            decoded[-1].put(np.flatnonzero(short_values == 0), long_values)
        values = np.hstack(decoded)
        self.numbers = np.concatenate(list(map(np.cumsum, id_deltas)))
        self.lengths = np.concatenate(lengths)
        self.symbols = values[0].astype(np.intp)
        self.identities = values[0]
        self.earlier = values[1:]
        self.identities[self.rare], self.ranks = np.concatenate(hashes), np.concatenate(
            ranks
        )
        self.rare_words = pa.chunked_array(
            filter(None, words), pa.string()
        ).combine_chunks()

    @classmethod
    def batches(cls, messages: Iterable[BlockMessage]) -> Iterator[ExcerptBatch]:
        pending, num_tokens = [], 0
        for *_, data in messages:
            pending.append(unpacked(data))
            num_tokens += pending[-1][1].sum()
            if num_tokens >= TOKENS_PER_BATCH:
                yield cls(pending)
                pending, num_tokens = [], 0
        if pending:
            yield cls(pending)


@dataclass(frozen=True)
class Network:
    """The class tree and parameter matrix: ``stretch`` weight rows per feature, then the priors of the ``subclasses``.

    Within a block, ``weights`` contains only the prior rows whose sorted indices are in ``held``. A block's network
    evaluates the softmaxes above the subclass ``border``, or those from there down if ``lower`` is set. A trained
    network can cache its exponentiated weights in ``factors``.
    """

    classes: WordClasses
    subclasses: int
    stretch: int
    weights: np.ndarray | None = None
    held: np.ndarray | None = None
    border: int | None = None
    lower: bool = False
    factors: np.ndarray | None = None

    @property
    def first_share(self) -> int:
        return len(CONTEXT_FEATURES) * self.stretch

    @property
    def trees(self) -> tuple[bool, ...]:
        """One flag per tree that this network evaluates, true for the rare-word tree."""
        return (True,) if self.lower else (False, True)

    @property
    def height(self) -> int:
        return self.first_share + self.subclasses

    def stretches(self, matrix: np.ndarray) -> np.ndarray:
        """Return a view of each feature's rows."""
        return matrix[: self.first_share].reshape(
            len(CONTEXT_FEATURES), self.stretch, *matrix.shape[1:]
        )

    def finished(self) -> Network:
        """Precompute ``factors`` so softmaxes can skip exponentiation, unless a logit could need clipping."""
        feature_weights = self.weights[: self.first_share]
        if (
            len(CONTEXT_FEATURES) * max(feature_weights.max(), -feature_weights.min())
            > MAX_LOGIT
        ):
            return self
        factors = concat_aligned([feature_weights], np.float32)
        return replace(self, factors=np.exp(factors, out=factors))

    def find(self, rows: np.ndarray) -> np.ndarray:
        """Map global indices of prior rows to their indices in ``weights``."""
        return (
            rows
            if self.held is None
            else self.first_share + np.searchsorted(self.held, rows)
        )

    def leaves(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.subclasses * (CLASS_SIZE - 1) + 1)).astype(
            np.int64
        ) + self.subclasses

    def subclass_choices(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`WordClasses.choices`, for rare words. A subclass is identified by the row of its priors.

        The tree uses a heap layout: the subclasses come first, followed by the leaves.
        """
        positions = np.arange(len(hashes))
        nodes = self.leaves(hashes)
        levels = [(positions[:0],) * 3]
        while len(
            active := np.flatnonzero(
                nodes > (self.border * CLASS_SIZE if self.lower else 0)
            )
        ):
            positions = positions.take(active)
            nodes = nodes.take(active) - 1
            nodes, slots = nodes >> CLASS_BITS, nodes & (CLASS_SIZE - 1)
            selected = (
                slice(None)
                if self.lower or self.border is None
                else nodes < self.border
            )
            levels.append(
                (
                    positions[selected],
                    nodes[selected] + self.first_share,
                    slots[selected],
                )
            )
        return tuple(map(np.concatenate, zip(*levels)))

    def choices(
        self, tokens: TokenBatch, places: np.ndarray, rare: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the paths to the tokens at ``places`` in the class tree, or in the subclass tree if ``rare``."""
        if not rare:
            return self.classes.choices(tokens.symbols.take(places))
        rare_indices = np.flatnonzero(tokens.symbols.take(places) == _RARE)
        word_indices, subclasses, slots = self.subclass_choices(
            tokens.identities.take(places.take(rare_indices))
        )
        return rare_indices.take(word_indices), subclasses, slots

    def feature_rows(
        self, tokens: TokenBatch, places: np.ndarray, classes: np.ndarray
    ) -> list[np.ndarray]:
        """For each feature, hash every (context, class) pair to one of that feature's weight rows."""
        salts = classes.astype(np.uint64) * _HASH_MULTIPLIER
        rows = []
        for feature, context_hashes in enumerate(tokens.histories):
            hashes = _take_rows(context_hashes, places)
            hashes += salts
            low_bits = hashes.astype(np.uint32)
            hashes >>= np.uint64(32)
            high_bits = hashes.astype(np.uint32)
            low_bits ^= high_bits
            rows.append(mod_uint64(high_bits, low_bits, self.stretch))
        return rows

    def evaluate(self, texts: pa.Array) -> pa.Array:
        """Return each text's in-vocabulary unigram statistics, log10 gain from the features, and rare words.

        Subclass gains are returned per rare word, since they only apply to words seen in training.
        """
        tokens = TokenBatch(texts, self.classes)
        gains, rare_gains = self.gains(tokens)
        stats = tokens.sums(self.classes.counts.take(tokens.symbols), gains)
        entries = pa.StructArray.from_arrays(
            [tokens.rare_words, rare_gains], ["word", "gain"]
        )
        stats["rare_words"] = to_list_array(entries, tokens.rare_lengths)
        return pa.StructArray.from_arrays(list(stats.values()), list(stats))

    def gains(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 gain over the priors per token in the class tree and per rare word in the subclass tree."""
        tree_gains = []
        for rare, positions in (
            (False, np.arange(len(tokens.symbols))),
            (True, tokens.rare),
        ):
            tree_gains.append(np.zeros(len(positions)))
            for start in range(
                0, len(positions) if rare in self.trees else 0, TOKENS_PER_LOOKUP
            ):
                chunk = positions[start : start + TOKENS_PER_LOOKUP]
                softmax = SoftmaxBatch(self, tokens, chunk, rare)
                ratios = (
                    _take_rows(softmax.odds.ravel(), softmax.chosen)
                    * softmax.scales
                    / _take_rows(softmax.shares.ravel(), softmax.chosen)
                )
                tree_gains[-1][start : start + len(chunk)] = np.bincount(
                    softmax.owners, np.log10(ratios), len(chunk)
                )
        return tree_gains[0], tree_gains[1].astype(np.float32)

    def learn(self, tokens: TokenBatch, visits: np.ndarray) -> None:
        """Maximize the log-likelihood with SGD. A row's step size decays with the square root of its ``visits``."""
        interleaved = InterleavedBatch(tokens)
        for positions, rare in product(interleaved.steps, self.trees):
            softmax = SoftmaxBatch(self, interleaved, positions, rare)
            gradients = softmax.chances
            gradients.ravel()[softmax.chosen] -= 1
            for feature in zip(
                self.stretches(self.weights),
                self.stretches(visits),
                softmax.rows,
                softmax.weights,
            ):
                _update_weights(*feature, gradients)


class PackedNetwork:
    """A network packed for broadcast. Feature weights only have 16-bit precision, so they are sent as float16."""

    def __init__(self, network: Network) -> None:
        self.layout = replace(network, weights=None)
        if network.weights is not None:
            feature_weights, self.shares = np.split(
                network.weights, [network.first_share]
            )
            self.features = feature_weights.astype(np.float16)

    def unpack(self) -> Network:
        return replace(
            self.layout,
            weights=concat_aligned([self.features, self.shares], np.float32),
        )

    @cached_property
    def _network(self) -> Network:
        return self.unpack()

    def evaluate(self, texts: pa.Array) -> pa.Array:
        return self._network.evaluate(texts)


class SoftmaxBatch:
    """The class softmaxes (or subclass softmaxes if ``rare``) at the given positions, one per row of ``chances``.

    For each softmax, ``owners`` holds its token index, ``chosen`` the flat index of its target slot, and ``rows`` the
    indices of its weight rows. Unless the network has factors, ``weights`` holds copies of those rows.
    """

    def __init__(
        self,
        network: Network,
        tokens: TokenBatch,
        places: np.ndarray,
        rare: bool = False,
    ) -> None:
        token_indices, classes, slots = network.choices(tokens, places, rare)
        if rare:
            priors = network.weights.take(network.find(classes), axis=0)
            target_priors = priors.take(np.arange(len(slots)) * CLASS_SIZE + slots)
            # Skip empty slots, which only unseen words reach, and subclasses whose single filled slot is certain.
            nontrivial = np.flatnonzero((target_priors > 0) & (target_priors < 1))
            token_indices, classes, slots, priors = (
                array.take(nontrivial, axis=0)
                for array in (token_indices, classes, slots, priors)
            )
        else:
            priors = _take_rows(network.classes.shares, classes)
        self.owners = token_indices
        self.shares = priors
        self.chosen = np.arange(len(slots)) * CLASS_SIZE + slots

        self.rows = network.feature_rows(
            tokens, _take_rows(places, token_indices), classes
        )
        if network.factors is None:
            self.weights = list(
                map(_take_rows, network.stretches(network.weights), self.rows)
            )
            first, second, *others = self.weights
            odds = reduce(iadd, others, first + second)
            np.exp(odds.clip(-MAX_LOGIT, MAX_LOGIT, out=odds), out=odds)
        else:
            odds = reduce(
                imul, map(_take_rows, network.stretches(network.factors), self.rows)
            )
        odds *= self.shares
        self.odds = odds
        self.scales = 1 / (odds @ np.ones(CLASS_SIZE, np.float32))

    @property
    def chances(self) -> np.ndarray:
        return _scale_rows(self.odds, self.scales)


@dataclass(frozen=True)
class BlockLayout:
    """A model's partitioning into ``count`` blocks, each laid out like ``network`` and starting with ``upper_shares``.

    A softmax's block depends on its context or class, never on the target slot, so probabilities still sum to one.
    Tokens are partitioned by the previous word, salted by the word before it, with one salt per ``spread`` occurrences.
    """

    network: Network
    count: int
    spread: int
    upper_shares: np.ndarray

    @property
    def shards_each(self) -> int:
        return -(-self.network.first_share // SHARD_ROWS)

    @cached_property
    def parts(self) -> np.ndarray:
        """For each symbol, the number of salt buckets for the tokens that follow it."""
        return (self.network.classes.counts // self.spread + 1).astype(np.uint64)

    def of_subclasses(self, subclasses: np.ndarray) -> np.ndarray:
        """Return the block of each lower subclass, which is determined by its subtree."""
        while (
            below_subtree_root := subclasses > len(self.upper_shares) * CLASS_SIZE
        ).any():
            subclasses = np.where(
                below_subtree_root, (subclasses - 1) >> CLASS_BITS, subclasses
            )
        return subclasses % self.count

    def innermost(self, hashes: np.ndarray) -> np.ndarray:
        """Return the parent subclass of each rare word's leaf."""
        return (self.network.leaves(hashes) - 1) >> CLASS_BITS

    def routes(
        self, tokens: TokenBatch, learning: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each token message kind with the positions of its tokens and their destination blocks."""
        salted_keys = _mix64(tokens.earlier[0]) + _hash_to_range(
            tokens.earlier[1], _take_rows(self.parts, np.roll(tokens.symbols, 1))
        )
        yield _UPPER_TOKENS, np.arange(len(salted_keys)), _hash_to_range(
            salted_keys, self.count
        ).view(np.int64)

        # When scoring, send a word to the block that holds its count even if it has no lower softmax.
        leaf_parents = self.innermost(tokens.identities.take(tokens.rare))
        selected = leaf_parents >= len(self.upper_shares) if learning else slice(None)
        yield _LOWER_TOKENS, tokens.rare[selected], self.of_subclasses(
            leaf_parents[selected]
        )

    def loads(self, batch: pa.RecordBatch, learning: bool) -> pa.RecordBatch:
        routes = self.routes(TokenBatch(batch["text"], self.network.classes), learning)
        blocks, token_counts = np.unique(
            np.concatenate([blocks for *_, blocks in routes]), return_counts=True
        )
        return pa.record_batch({"block": blocks, "tokens": token_counts})

    def send(
        self, batches: Iterator[pa.RecordBatch], learning: bool
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_SEARCH)):
            tokenized_batches = self.network.classes.read(
                batch["text"] for batch in chunk
            )
            yield from (
                self.token_parcels(batch, learning, tokenized)
                for batch, tokenized in zip(chunk, tokenized_batches)
            )

    def token_parcels(
        self,
        batch: pa.RecordBatch,
        learning: bool = False,
        tokenized: TokenizedTexts | None = None,
    ) -> pa.RecordBatch:
        tokens = TokenBatch(batch["text"], self.network.classes, tokenized)
        text_ids = batch["number"].to_numpy()
        messages = []
        for kind, *route in self.routes(tokens, learning):
            include_words = kind == _LOWER_TOKENS and not learning
            excerpts = tokens.excerpts(
                text_ids, *route, ranked=not learning, spelled=include_words
            )
            messages += [(block, kind, text_ids[0], data) for block, data in excerpts]
        return messages_to_batch(messages)

    def count_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for words, counts in _iter_rare_words(batches, self.network.classes):
            block_groups = group_indices(
                self.of_subclasses(self.innermost(_hash_words(words)))
            )
            yield messages_to_batch(
                [
                    (
                        block,
                        _COUNTS,
                        0,
                        pack_arrays(words.take(indices), counts.take(indices)),
                    )
                    for block, indices in block_groups
                ]
            )

    def share_parcels(self, shards: pa.RecordBatch) -> pa.RecordBatch:
        rows = (
            shards["shard"].to_numpy()[:, None] * SHARD_ROWS + np.arange(SHARD_ROWS)
        ).ravel()
        priors = np.frombuffer(
            b"".join(shards["data"].to_pylist()), np.float32
        ).reshape(-1, CLASS_SIZE)
        is_lower = (rows >= self.network.first_share + len(self.upper_shares)) & (
            rows < self.network.height
        )
        rows, priors = rows[is_lower], priors[is_lower]
        block_groups = group_indices(
            self.of_subclasses(rows - self.network.first_share)
        )
        return messages_to_batch(
            [
                (block, _SHARES, 0, pack_arrays(rows[indices], priors[indices]))
                for block, indices in block_groups
            ]
        )

    def opened(
        self, messages: Iterator[BlockMessage]
    ) -> Iterator[tuple[int, Network, pa.Table, ExcerptBatch]]:
        """Yield (block ID, network, word counts, tokens) per token batch. The networks share one weight array."""
        border = len(self.upper_shares)
        weights = None
        counts = _WORD_COUNTS_SCHEMA.empty_table()
        feature_shards = np.zeros(
            (self.shards_each, SHARD_ROWS * CLASS_SIZE), np.float16
        )
        prior_chunks = [
            (self.network.first_share + np.arange(border), self.upper_shares)
        ]
        for (block, kind), group in groupby(messages, itemgetter(0, 1)):
            if kind == _SHARES:
                prior_chunks += [unpacked(data) for *_, data in group]
            elif kind == _WEIGHTS:
                for *_, shard, data in group:
                    feature_shards[shard] = np.frombuffer(data, np.float16)
            elif kind == _COUNTS:
                counts = _unpack_word_counts(data for *_, data in group)
            else:
                if weights is None:
                    prior_rows, priors = map(np.concatenate, zip(*prior_chunks))
                    feature_weights = feature_shards.reshape(-1, CLASS_SIZE)[
                        : self.network.first_share
                    ]
                    weights = concat_aligned(
                        [feature_weights, priors[prior_rows.argsort()]], np.float32
                    )
                network = replace(self.network, weights=weights, border=border)
                if kind == _LOWER_TOKENS:
                    network = replace(network, held=np.sort(prior_rows), lower=True)
                for tokens in ExcerptBatch.batches(group):
                    yield block, network, counts, tokens

    def learn(self, messages: Iterator[BlockMessage]) -> Iterator[pa.RecordBatch]:
        """Train on a block's tokens starting from zero weights, and emit the result as updates to be averaged."""
        visits = np.zeros(self.network.first_share, np.uint32)
        network = None
        for block, network, _, tokens in self.opened(messages):
            network.learn(tokens, visits)
            first_shard = block * self.shards_each
        rows = np.flatnonzero(visits)
        for shard, shard_slice in iter_shard_slices(rows):
            yield encode_updates(
                first_shard + shard,
                rows[shard_slice],
                visits[rows[shard_slice]],
                network.weights[rows[shard_slice]],
                _CHANGE,
            )

    def evaluate(self, messages: Iterator[BlockMessage]) -> Iterator[pa.RecordBatch]:
        """Yield partial per-text statistics for a block's tokens, grouped by ranges of consecutive text IDs."""
        scoring_network = None
        for _, network, word_counts, tokens in self.opened(messages):
            scoring_network = scoring_network or network.finished()
            gains, rare_gains = replace(network, factors=scoring_network.factors).gains(
                tokens
            )
            if network.lower:
                counts = _lookup_counts(tokens.rare_words, word_counts)
                # Unseen words get no subclass gain. The NaN also discards their gain from the upper subclasses.
                rare_gains[counts == 0] = np.nan
                # Count each token only in the block where its path starts.
                sums = tokens.sums(counts, gains) | {
                    "tokens": np.zeros_like(tokens.lengths)
                }
            else:
                sums = tokens.sums(network.classes.counts.take(tokens.symbols), gains)
            entries = pa.StructArray.from_arrays(
                [tokens.ranks.astype(np.uint32), rare_gains], ["rank", "gain"]
            )
            sums["rare"] = to_list_array(entries, tokens.rare_lengths)
            stats = pa.record_batch({"number": tokens.numbers, **sums})
            groups, indices_by_group = zip(
                *group_indices(tokens.numbers // TEXTS_PER_GROUP)
            )
            yield pa.record_batch(
                {
                    "texts": groups,
                    "data": [
                        pack_arrays(*stats.take(indices).columns)
                        for indices in indices_by_group
                    ],
                }
            )


@dataclass(frozen=True)
class ShardedNetwork:
    """The broadcast layout (``blocks``) and a DataFrame of messages with each block's priors, weights and counts."""

    blocks: Broadcast[BlockLayout]
    held: DataFrame

    @classmethod
    def untrained(
        cls, network: Network, count: int, tokens_per_salt: int, priors: DataFrame
    ) -> ShardedNetwork:
        top_rows = np.zeros(
            (
                network.first_share + min(network.subclasses, UPPER_SUBCLASSES),
                CLASS_SIZE,
            ),
            np.float32,
        )
        _apply_shard_updates(
            top_rows,
            priors.filter(col("shard") <= len(top_rows) // SHARD_ROWS),
            np.float32,
        )
        layout = BlockLayout(
            replace(network, weights=None),
            count,
            tokens_per_salt,
            top_rows[network.first_share :],
        )
        layout_bc = priors.sparkSession.sparkContext.broadcast(layout)
        messages = map_batches(
            priors,
            lambda batches: map(layout_bc.value.share_parcels, batches),
            MESSAGE_SCHEMA,
        )
        return cls(layout_bc, materialize_and_cleanup(messages, "lower-shares"))

    def with_weights(self, shards: DataFrame) -> ShardedNetwork:
        shards_per_block = self.blocks.value.shards_each
        weights = shards.selectExpr(
            f"shard DIV {shards_per_block}",
            f"{_WEIGHTS}L",
            f"shard % {shards_per_block}",
            "data",
        )
        return replace(self, held=self.held.union(weights))

    def with_counts(self, counts: DataFrame) -> ShardedNetwork:
        layout_bc = self.blocks
        messages = map_batches(
            counts,
            lambda batches: layout_bc.value.count_parcels(batches),
            MESSAGE_SCHEMA,
        )
        return replace(
            self, held=self.held.union(materialize_and_cleanup(messages, "rare-counts"))
        )

    def trained(self, texts: DataFrame) -> ShardedNetwork:
        texts_with_id = texts.withColumn("number", monotonically_increasing_id())
        updates = self._map(
            texts_with_id,
            self.lanes(texts, learning=True),
            BlockLayout.learn,
            SHARD_SCHEMA,
            learning=True,
        )
        return self.with_weights(average_updates(updates, _CHANGE))

    def figures(self, texts: DataFrame, end: int) -> DataFrame:
        """Compute statistics (``figures``) for materialized texts, keyed by ``number``, which must be below ``end``."""
        tasks_per_block = self.lanes(texts, SCORING_WAVES)
        wave_stats = []
        for start, stop in pairwise(
            end * wave // SCORING_WAVES for wave in range(SCORING_WAVES + 1)
        ):
            wave_texts = texts.filter(col("number").between(start, stop - 1))
            partial_stats = self._map(
                wave_texts,
                tasks_per_block,
                BlockLayout.evaluate,
                "texts bigint, data binary",
            ).groupBy("texts")
            wave_stats.append(
                materialize_and_cleanup(
                    partial_stats.applyInArrow(
                        _sum_partial_stats,
                        f"number bigint, figures struct<{_SCORE_SUM_FIELDS}>",
                    ),
                    "figures",
                )
            )
        return reduce(DataFrame.union, wave_stats)

    def lanes(
        self, texts: DataFrame, num_waves: int = 1, learning: bool = False
    ) -> np.ndarray:
        """Estimate the number of tasks each block needs from a sample of the texts."""
        layout_bc = self.blocks
        schema = "block bigint, tokens bigint"
        sample = texts.sample(SAMPLED_SHARE, seed=1).coalesce(
            texts.sparkSession.sparkContext.defaultParallelism
        )
        block_loads = map_batches(
            sample,
            lambda batches: (
                layout_bc.value.loads(batch, learning) for batch in batches
            ),
            schema,
        )
        num_tasks = ceil(
            F.sum("tokens") / (SAMPLED_SHARE * TOKENS_PER_TASK * num_waves)
        ).alias("tasks")
        tasks_per_block = np.ones(layout_bc.value.count, np.int64)
        for block, count in (
            block_loads.groupBy("block").agg(num_tasks).filter("tasks > 1").collect()
        ):
            tasks_per_block[block] = count
        return tasks_per_block

    def _map(
        self,
        texts: DataFrame,
        tasks_per_block: np.ndarray,
        process_block: Callable[
            [BlockLayout, Iterator[BlockMessage]], Iterator[pa.RecordBatch]
        ],
        schema: str,
        learning: bool = False,
    ) -> DataFrame:
        layout_bc = self.blocks
        token_messages = map_batches(
            texts,
            lambda batches: layout_bc.value.send(batches, learning),
            MESSAGE_SCHEMA,
        )
        return map_blocks(
            self.held,
            token_messages,
            tasks_per_block,
            lambda messages: process_block(layout_bc.value, messages),
            schema,
        )


@dataclass(frozen=True)
class MaxentModel:
    """The network and a table of every training token (``word``) with its ``count``.

    A matrix that is too large to broadcast is stored in ``sharded``, in which case the network holds no weights.
    """

    network: Network
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    sharded: ShardedNetwork | None = None

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

        ``score`` comes from the model and ``base_score`` from the smoothed unigram baseline. Both cover the whole text
        and treat all unseen words as a single event. A null or empty text has one token, EOS.
        """
        id_col, stats_col = (
            unique_column_name(documents, name) for name in ("row", "part")
        )
        docs_with_id = documents.withColumn(id_col, monotonically_increasing_id())
        evaluate = self._by_broadcast if self.sharded is None else self._by_blocks

        unseen_log_prob = np.log10(
            SMOOTHING / (self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
        ).item()
        stats = col(stats_col)
        base_score = stats["tokens"] * unseen_log_prob + stats["evidence"]
        score_columns = {
            "n_tokens": stats["tokens"],
            "n_known": stats["known"],
            "base_score": base_score,
            "score": base_score + stats["gain"],
        }
        return (
            evaluate(docs_with_id, text, id_col, stats_col)
            .withColumns(score_columns)
            .drop(id_col, stats_col)
        )

    def _by_broadcast(
        self, docs_with_id: DataFrame, text: str, id_col: str, stats_col: str
    ) -> DataFrame:
        """Replace the text of documents keyed by ``id_col`` with statistics over all their tokens (``stats_col``)."""
        evaluate_udf = make_model_udf(
            docs_with_id.sparkSession,
            PackedNetwork.evaluate,
            PackedNetwork(self.network),
            _SCORE_STATS_SCHEMA,
        )
        partial_stats = materialize_and_cleanup(
            docs_with_id.withColumn(stats_col, evaluate_udf(text_or_empty(text))).drop(
                text
            ),
            "language-model",
        )
        rare_words = partial_stats.select(id_col, inline(f"{stats_col}.rare_words"))
        rare_col = unique_column_name(partial_stats, "rare")

        terms = {
            "known": lit(1),
            "evidence": log10(col("count") / SMOOTHING + 1),
            "gain": col("gain"),
        }
        sums = struct(*(F.sum(term).alias(name) for name, term in terms.items()))
        rare_stats = (
            rare_words.join(self.counts, "word")
            .groupBy(id_col)
            .agg(sums.alias(rare_col))
        )
        totals = [
            expr(f"{stats_col}.{name} + coalesce({rare_col}.{name}, 0) AS {name}")
            for name in terms
        ]
        return (
            partial_stats.join(rare_stats, id_col, "left")
            .withColumn(stats_col, struct(f"{stats_col}.tokens", *totals))
            .drop(rare_col)
        )

    def _by_blocks(
        self, docs_with_id: DataFrame, text: str, id_col: str, stats_col: str
    ) -> DataFrame:
        """Like :meth:`_by_broadcast`, for a sharded model."""
        docs_with_id, metrics = materialize_with_metrics(
            docs_with_id, "numbered-texts", end=coalesce(F.max(id_col) + 1, lit(0))
        )
        texts = docs_with_id.select(
            col(id_col).alias("number"), text_or_empty(text).alias("text")
        )
        return docs_with_id.drop(text).join(
            self.sharded.figures(texts, metrics["end"]).toDF(id_col, stats_col), id_col
        )


def train_maxent_model(
    documents: DataFrame,
    text: str = "text",
    *,
    classed_words: int = 2**17,
    tokens_per_row: int = 64,
    phases: int = 4,
    broadcast_bytes: int = 2**28,
    block_rows: int = 2**17,
) -> MaxentModel:
    """Train on all texts for one epoch. Texts are tokenized on ASCII whitespace, with A-Z lowercased.

    The top ``classed_words`` words are grouped by frequency and all others by hash. Each feature gets one weight row
    per ``tokens_per_row`` training tokens, in blocks of at most ``block_rows``. Each block runs SGD on its own tokens;
    when several tasks share a block, their updates to a row are averaged, weighted by visit count.

    If there is only one block, all tasks share it. The texts are then split across ``phases`` rounds, and the updates
    are averaged after each. The block is also broadcast for scoring, unless it exceeds ``broadcast_bytes``.
    """
    texts = documents.select(text_or_empty(text).alias("text"))
    counts, totals = materialize_with_metrics(
        _count_tokens(texts),
        "token-counts",
        tokens=expr("coalesce(sum(count), 0)"),
        ends=coalesce(F.sum(when(col("word") == EOS_TOKEN, col("count"))), lit(0)),
    )
    top_words = _get_top_words(
        counts.filter(octet_length("word").between(1, MAX_VOCAB_WORD_LENGTH)),
        classed_words,
    )
    vocab = pa.array([EOS_TOKEN, *top_words["word"].to_pylist()], pa.string())
    vocab_counts = np.concatenate([[totals["ends"]], top_words["count"].to_numpy()])
    num_rare_words = max(totals["rows"] - len(vocab), 0)
    rare_mass = totals["tokens"] - vocab_counts.sum() + SMOOTHING * (num_rare_words + 1)

    classes = WordClasses.build(vocab, vocab_counts, float(rare_mass))
    num_rows = BASE_ROWS + totals["tokens"] // tokens_per_row
    num_blocks = -(-num_rows // block_rows)
    network = Network(
        classes, -(-num_rare_words // (CLASS_SIZE - 1)), -(-num_rows // num_blocks)
    )
    model = MaxentModel(network, counts, totals["tokens"], totals["rows"])
    # Limit skew: no word contributes more than a sixteenth of a block's average token count.
    priors = _build_initial_shards(counts, network)
    tokens_per_salt = totals["tokens"] // (16 * num_blocks) + 1
    if num_blocks > 1:
        sharded = ShardedNetwork.untrained(
            network, num_blocks, tokens_per_salt, priors
        ).trained(texts)
        return replace(model, sharded=sharded.with_counts(counts))

    network = replace(
        network, weights=np.zeros((network.height, CLASS_SIZE), np.float32)
    )
    _apply_shard_updates(network.weights, priors, np.float32)
    for phase in range(phases if totals["tokens"] else 0):
        phase_texts = texts.filter(pmod(xxhash64("text"), lit(phases)) == phase)
        _apply_shard_updates(
            network.weights, _compute_mean_update(phase_texts, network), np.float16
        )
    if network.weights.nbytes <= broadcast_bytes:
        return replace(model, network=network)
    weights = documents.sparkSession.createDataFrame(
        _split_feature_shards(network), SHARD_SCHEMA
    )
    sharded = ShardedNetwork.untrained(
        network, 1, tokens_per_salt, priors
    ).with_weights(weights)
    return replace(model, sharded=sharded.with_counts(counts))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit values; 32 bits could not address every row of a large matrix."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _hash_to_range(values: np.ndarray, bounds: np.ndarray | int) -> np.ndarray:
    """Hash each value into ``[0, bound)``."""
    return (_mix64(values) >> 32) * bounds >> 32


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word. Words must be non-empty."""
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = pc.binary_join(
        to_list_array(words.cast(pa.binary()), np.array([len(words)])), b""
    )[0].as_py()
    positional_codes = (
        lengths_to_positions(lengths) * 256 + np.frombuffer(word_bytes, np.uint8) + 1
    ).astype(np.uint64)
    return _mix64(
        np.add.reduceat(
            _mix64(_mix64(positional_codes)), lengths_to_offsets(lengths)[:-1]
        )
    )


def _take_rows(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather rows at indices known to be valid, avoiding NumPy's slower bounds check."""
    return values.take(places, axis=0, mode="wrap")


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. NumPy broadcasting is slower for rows this short."""
    scaled = factors.repeat(CLASS_SIZE).reshape(matrix.shape)
    scaled *= matrix
    return scaled


def _update_weights(
    weights: np.ndarray,
    visits: np.ndarray,
    rows: np.ndarray,
    row_copies: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Increment each row's visit count and apply a gradient step to its weights. Overwrites ``row_copies``.

    ``np.add.at`` is slow, especially on a matrix that does not fit in the CPU cache. It is therefore only used to
    accumulate a row's duplicate updates into its last copy, and whole rows are then written back.
    """
    old_visits = _take_rows(visits, rows)
    positions = np.arange(len(rows), dtype=visits.dtype)
    # Assigning to a repeated index keeps the last value, which identifies duplicate rows without sorting.
    visits[rows] = positions
    last_positions = _take_rows(visits, rows)
    (duplicates,) = (last_positions != positions).nonzero()
    targets = _take_rows(last_positions, duplicates).astype(np.intp)
    hits = np.bincount(targets, minlength=len(rows)).astype(visits.dtype) + 1
    hits[duplicates] = _take_rows(hits, targets)
    visits[rows] = new_visits = old_visits + hits
    # Without damping, a row that is hit many times in one step would overshoot.
    inverse_rates = DAMPING * hits.astype(np.float32)
    inverse_rates += np.sqrt((new_visits + PRIOR_VISITS).astype(np.float32)) * (
        1 / LEARNING_RATE
    )
    deltas = _scale_rows(gradients, -1 / inverse_rates)

    # View each pair of adjacent slots as one complex number to halve the work of np.add.at.
    width = CLASS_SIZE // 2
    pair_indices = (targets * width).repeat(width)
    pair_indices += np.arange(len(pair_indices)) & (width - 1)
    np.add.at(
        row_copies.view(np.complex64).ravel(),
        pair_indices,
        _take_rows(deltas, duplicates).view(np.complex64).ravel(),
    )
    row_copies += deltas
    weights.view(_ROW_DTYPE).put(rows, row_copies.view(_ROW_DTYPE), mode="wrap")


def _lookup_counts(words: pa.Array, counts: pa.Table) -> np.ndarray:
    """Return each word's count, or zero if missing. Only ``words`` is indexed, since the table can be much larger."""
    encoded = words.dictionary_encode()
    indices = pc.index_in(counts["word"], encoded.dictionary)
    dictionary_counts = np.zeros(len(encoded.dictionary), np.int64)
    dictionary_counts[indices.drop_null().to_numpy()] = (
        counts["count"].filter(indices.is_valid()).to_numpy()
    )
    return dictionary_counts.take(encoded.indices.to_numpy())


def _iter_rare_words(
    batches: Iterator[pa.RecordBatch], classes: WordClasses
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the rare words and their counts from batches of word counts."""
    # Process several batches at a time, since every lookup rebuilds the vocabulary index.
    while chunk := list(islice(batches, 16)):
        word_counts = pa.Table.from_batches(chunk)
        rare_counts = word_counts.filter(
            pc.invert(pc.is_in(word_counts["word"], classes.words))
        )
        yield rare_counts["word"].combine_chunks().cast(pa.string()), rare_counts[
            "count"
        ].to_numpy()


def _get_top_words(counts: DataFrame, number: int) -> pa.Table:
    """Return the ``number`` most frequent words.

    A histogram gives a minimum count to filter on; otherwise every task would send its own top words to a single task.
    """
    min_count, num_candidates = 0, 0
    for exponent, num_words in sorted(
        counts.groupBy(length(F.bin("count")) - 1).count().collect(), reverse=True
    ):
        if num_candidates < number:
            min_count = 2**exponent
            num_candidates = num_candidates + num_words
    top_words = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(number)
    )
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``count``. Partial counts are shuffled packed, since one row each costs far more.

    Words are hashed into at least as many buckets as there are input partitions, so buckets do not grow with the input.
    """
    num_buckets = max(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while tokenized := [
            split_words(pc.ascii_lower(batch["text"]))
            for batch in islice(batches, BATCHES_PER_SEARCH)
        ]:
            words, counts = (
                pa.chunked_array([words for words, _ in tokenized])
                .value_counts()
                .flatten()
            )
            messages = [
                (
                    0,
                    pack_arrays(
                        pa.array([EOS_TOKEN]),
                        pa.array([sum(len(lengths) for _, lengths in tokenized)]),
                    ),
                )
            ]
            for bucket, indices in group_indices(
                _hash_to_range(_hash_words(words), num_buckets)
            ):
                messages.append(
                    (bucket, pack_arrays(words.take(indices), counts.take(indices)))
                )
            yield pa.record_batch(
                list(map(pa.array, zip(*messages))), names=["bucket", "data"]
            )

    def merge_counts(messages: pa.Table) -> pa.Table:
        counts = _unpack_word_counts(messages["data"].to_pylist())
        sums = counts.group_by("word", use_threads=False).aggregate([("count", "sum")])
        return pa.table([sums["word"], sums["count_sum"]], schema=_WORD_COUNTS_SCHEMA)

    messages = map_batches(texts, count_partition, "bucket bigint, data binary")
    return messages.groupBy("bucket").applyInArrow(
        merge_counts, "word string, count bigint"
    )


def _unpack_word_counts(payloads: Iterable[bytes]) -> pa.Table:
    return pa.concat_tables(
        pa.table(list(unpacked(data)), schema=_WORD_COUNTS_SCHEMA) for data in payloads
    )


def _build_initial_shards(counts: DataFrame, network: Network) -> DataFrame:
    """Build the untrained matrix shards, with no feature weights and the unigram priors of each subclass's slots."""
    network_bc = counts.sparkSession.sparkContext.broadcast(network)

    def compute_partial_priors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, word_counts in _iter_rare_words(batches, network_bc.value.classes):
            word_indices, subclasses, slots = network_bc.value.subclass_choices(
                _hash_words(words)
            )
            rows, row_indices = np.unique(subclasses, return_inverse=True)
            masses = np.zeros((len(rows), CLASS_SIZE))
            np.add.at(
                masses.ravel(),
                row_indices * CLASS_SIZE + slots,
                word_counts.take(word_indices) + SMOOTHING,
            )
            totals = masses.sum(axis=1)
            for shard, shard_slice in iter_shard_slices(rows):
                yield encode_updates(
                    shard,
                    rows[shard_slice],
                    totals[shard_slice],
                    masses[shard_slice] / totals[shard_slice, None],
                    _SHARE,
                )

    priors = average_updates(
        map_batches(counts, compute_partial_priors, SHARD_SCHEMA), _SHARE
    )
    network_bc.destroy()
    return priors


def _compute_mean_update(texts: DataFrame, network: Network) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    network_bc = sc.broadcast(PackedNetwork(network))
    # Each task emits every row it visited, so use no more tasks than can run concurrently.
    coalesced = texts.coalesce(sc.defaultParallelism)
    updates = map_batches(
        coalesced,
        lambda batches: _train_partition(
            network_bc.value.unpack(), network_bc.value.features, batches
        ),
        SHARD_SCHEMA,
    )
    mean_update = average_updates(updates, _CHANGE)
    network_bc.destroy()
    return mean_update


def _train_partition(
    network: Network, initial_weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train the network in place, and emit its deltas from ``initial_weights`` as updates to be averaged."""
    visits = np.zeros(len(network.weights), np.uint32)
    for batch in batches:
        network.learn(TokenBatch(batch["text"], network.classes), visits)
    rows = np.flatnonzero(visits)
    for shard, shard_slice in iter_shard_slices(rows):
        deltas = network.weights.take(rows[shard_slice], axis=0) - initial_weights.take(
            rows[shard_slice], axis=0
        )
        yield encode_updates(
            shard, rows[shard_slice], visits.take(rows[shard_slice]), deltas, _CHANGE
        )


def _split_feature_shards(network: Network) -> list[tuple[int, bytes]]:
    feature_weights = np.pad(
        PackedNetwork(network).features,
        ((0, -network.first_share % SHARD_ROWS), (0, 0)),
    )
    return [
        (shard, rows.tobytes())
        for shard, rows in enumerate(
            feature_weights.reshape(-1, SHARD_ROWS, CLASS_SIZE)
        )
    ]


def _sum_partial_stats(parts: pa.Table) -> pa.Table:
    """Aggregate the blocks' partial statistics into totals per text."""
    text_ids, *terms, rare_entries = map(
        pa.concat_arrays, zip(*map(unpacked, parts["data"].to_pylist()))
    )
    text_ids, text_indices = np.unique(text_ids.to_numpy(), return_inverse=True)
    tokens, known, evidence, gain = (
        np.bincount(text_indices, term.to_numpy()) for term in terms
    )
    # Each rare word appears twice with the same rank: once from the upper subclasses and once from its leaf's block.
    rare_text_indices, (ranks, rare_gains) = (
        text_indices.repeat(rare_entries.value_lengths().to_numpy()),
        rare_entries.flatten().flatten(),
    )
    lengths = np.bincount(rare_text_indices, minlength=len(text_ids)) // 2
    rare_gains = np.bincount(
        lengths_to_offsets(lengths).take(rare_text_indices) + ranks.to_numpy(),
        rare_gains.to_numpy(),
    )
    gain += np.bincount(
        lengths_to_segment_ids(lengths),
        np.where(np.isnan(rare_gains), 0, rare_gains),
        len(text_ids),
    )
    sums = {
        "tokens": tokens.astype(np.int64),
        "known": known.astype(np.int64),
        "evidence": evidence,
        "gain": gain,
    }
    return pa.table(
        {
            "number": text_ids,
            "figures": pa.StructArray.from_arrays(list(sums.values()), list(sums)),
        }
    )


def _apply_shard_updates(matrix: np.ndarray, shards: DataFrame, value: type) -> None:
    for shard, data in shards.toLocalIterator():
        rows = matrix[shard * SHARD_ROWS :][:SHARD_ROWS]
        rows[:] = apply_deltas(
            rows, np.frombuffer(data, value).reshape(-1, CLASS_SIZE)[: len(rows)]
        )
