"""Byte-pair encoding and decoding from a tokenizer file, with output identical to the tokenizers library.

Long texts are recursively bisected, ignoring word boundaries, and the chunks are encoded in separate tasks.
Their token IDs are then merged pairwise up the same tree. Tokens near a chunk boundary may be wrong, so a window
around the boundary is re-encoded, doubling in size until it exactly matches the IDs on both sides. This does not
require whitespace to split on, so it also works for minified code, encoded data and scripts without spaces.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from tokenizers import Tokenizer

from feedwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_bounded_batches,
    split_words,
)
from feedwright.llm.columns import text_or_empty
from feedwright.llm.workers import make_model_udf
from feedwright.operators.skew import get_shuffle_partitions
from feedwright.scratch import materialize

MAX_CHUNK_CHARS = 2**15
INITIAL_WINDOW_SIZE = 64
# Number of consecutive tokens that must match on each side of a boundary window.
MIN_MATCHING_TOKENS = 4
WORD_CACHE_BYTES = 32 * 2**20
ROUND_TRIP_COLUMNS = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

# Normalizers that are safe for per-word encoding, provided the tokenizer treats all whitespace alike and drops it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TokenizerCodec:
    """Encode and decode text using a tokenizer definition, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        self.wordwise = _is_wordwise(config)
        self.has_decoder = config["decoder"] is not None
        self.first_window = max(
            [
                INITIAL_WINDOW_SIZE,
                *(2 * len(token["content"]) for token in config["added_tokens"]),
            ]
        )
        self._memo = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str | Path) -> TokenizerCodec:
        """Load a tokenizer file on the driver. Its contents are broadcast, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple[Callable[[str], TokenizerCodec], tuple[str]]:
        return _get_cached_codec, (self.definition,)

    def encode(
        self,
        documents: DataFrame,
        text_col: str = "text",
        *,
        round_trip: bool = False,
        piece_size: int = MAX_CHUNK_CHARS,
    ) -> DataFrame:
        """Replace the text column with the token ``ids`` of the full text. Null or empty text yields an empty array.

        ``round_trip`` also adds the IDs as little-endian 32-bit integers (``packed_ids``) and the decoded text
        (``decoded``) in the same pass. Only texts longer than ``piece_size`` characters are chunked and shuffled.
        """
        spark = documents.sparkSession
        num_partitions = get_shuffle_partitions(documents)
        result_fields = (
            ROUND_TRIP_COLUMNS if round_trip else {"ids": ROUND_TRIP_COLUMNS["ids"]}
        )
        result_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in result_fields.items())}>"

        def make_result_udf(
            method: Callable[[TokenizerCodec, pa.Array], pa.Array],
        ) -> Callable[[Column], Column]:
            def build_result(codec: TokenizerCodec, values: pa.Array) -> pa.Array:
                ids = method(codec, values)
                extras = (
                    [_pack_token_ids(ids), codec.decode_batch(ids)]
                    if round_trip
                    else []
                )
                return pa.StructArray.from_arrays([ids, *extras], list(result_fields))

            return make_model_udf(spark, build_result, self, result_type)

        # Pack the passthrough columns into a struct. A placeholder text field ensures it has at least one field.
        passthrough_cols = documents.drop(text_col, *result_fields).columns
        passthrough = struct(
            lit("").alias(text_col),
            *(documents[f"`{name}`"] for name in passthrough_cols),
        )
        input_df = documents.select(
            passthrough.alias("others"), text_or_empty(text_col).alias("text")
        )
        is_long = length("text") > piece_size
        short_encoded_df = input_df.filter(~is_long).select(
            "others",
            make_result_udf(TokenizerCodec.encode_batch)("text").alias("result"),
        )

        bisect_udf = make_model_udf(spark, _halve_batch, piece_size, "array<string>")
        encode_udf = make_model_udf(
            spark, TokenizerCodec.encode_batch, self, "array<int>"
        )
        long_df = materialize(
            input_df.filter(is_long).withColumn("row", monotonically_increasing_id()),
            "long-texts",
        )
        long_encoded_df = (
            long_df.select("row", "others", bisect_udf("text").alias("pieces"))
            .select("row", "others", posexplode("pieces").alias("place", "text"))
            .withColumn("others", expr("IF(place = 0, others, NULL)"))
            .repartition(num_partitions, "row", "place")
            .select(
                "row",
                "others",
                struct("place", "text", encode_udf("text").alias("ids")).alias("piece"),
            )
            .repartition(num_partitions, "row")
            .groupBy("row")
            .agg(
                any_value("others", True).alias("others"),
                collect_list("piece").alias("pieces"),
            )
            .select(
                "others",
                make_result_udf(TokenizerCodec.concatenate_batch)("pieces").alias(
                    "result"
                ),
            )
        )
        return short_encoded_df.union(long_encoded_df).select(
            *(col("others")[n].alias(n) for n in passthrough_cols), "result.*"
        )

    def decode(
        self, encoded_df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the decoded text, including special tokens. Null and unknown IDs are skipped; no IDs decode to ''."""
        decode_udf = make_model_udf(
            encoded_df.sparkSession, TokenizerCodec.decode_batch, self, "string"
        )
        return encoded_df.withColumn(
            output_col, decode_udf(col(ids_col).cast("array<int>"))
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        size = max(self.tokenizer.get_vocab().values()) + 1
        return pa.array(
            [self.tokenizer.id_to_token(token_id) for token_id in range(size)],
            pa.string(),
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode texts. If whitespace only separates words, encode each distinct word once, using a bounded cache."""
        if not self.wordwise:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        words, lengths = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cached_words, cached_ids = self._memo
        batch_indices = (
            pc.index_in(cached_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        all_ids = pa.concat_arrays(
            [
                cached_ids,
                *map(self._encode_words, iter_bounded_batches(new_words, max_rows=256)),
            ]
        )
        if cached_words.nbytes + new_words.nbytes + all_ids.nbytes <= WORD_CACHE_BYTES:
            self._memo = pa.concat_arrays([cached_words, new_words]), all_ids
        ids_by_word = all_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(
            ids_by_word.flatten(),
            np.diff(ids_by_word.offsets.to_numpy()[lengths_to_offsets(lengths)]),
        )

    def concatenate_batch(self, chunk_lists: pa.Array) -> pa.Array:
        merged_ids = []
        for chunks in chunk_lists:
            sorted_chunks = chunks.values.sort(by="place")
            ids = [
                chunk_ids.values.to_numpy() for chunk_ids in sorted_chunks.field("ids")
            ]
            merged_ids.append(
                self._concatenate(sorted_chunks.field("text").to_pylist(), ids)[1]
            )
        return pa.array(merged_ids, pa.list_(pa.int32()))

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        in_vocab = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        valid = (ids >= 0) & (ids < len(in_vocab)) & in_vocab.take(ids, mode="clip")
        ids = ids[valid]
        lengths = np.diff(lengths_to_offsets(valid)[lengths_to_offsets(lengths)])
        if self.has_decoder:
            texts = self.tokenizer.decode_batch(
                to_list_array(ids, lengths).to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        return pc.binary_join(to_list_array(self._spellings.take(ids), lengths), " ")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. Encoding them as a single text is twice as fast as one call per word."""
        encoding = self.tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        word_indices = (
            np.searchsorted(
                word_starts, [start for start, _ in encoding.offsets], "right"
            )
            - 1
        )
        return to_list_array(
            np.array(encoding.ids, np.int32),
            np.bincount(word_indices, minlength=len(words)),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _concatenate(
        self, texts: Sequence[str], ids: Sequence[np.ndarray]
    ) -> tuple[str, np.ndarray]:
        if len(texts) == 1:
            return texts[0], ids[0]
        middle = len(texts) // 2
        left, left_ids = self._concatenate(texts[:middle], ids[:middle])
        right, right_ids = self._concatenate(texts[middle:], ids[middle:])
        return left + right, self._join(left, left_ids, right, right_ids)

    def _join(
        self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the token IDs of two adjacent chunks into the IDs of ``left + right``.

        Each half of the window is also encoded separately. It matches its chunk's IDs near the boundary and the
        window's IDs away from it. Where the two matches overlap, all three have the same tokens at the same position.
        """
        window_size = self.first_window
        while True:
            tail = left[-window_size:]
            head = right[:window_size]
            tail_ids = self._ids(tail)
            head_ids = self._ids(head)
            window_ids = self._ids(tail + head)
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = _common_prefix_length(
                head_ids[::-1], window_ids[prefix_len:][::-1]
            )
            left_trim = len(tail_ids) - prefix_len
            right_trim = len(head_ids) - suffix_len
            left_matches = _common_prefix_length(
                tail_ids[::-1], left_ids[::-1]
            ) - left_trim >= MIN_MATCHING_TOKENS and _has_base_character(tail)
            right_matches = _common_prefix_length(
                head_ids, right_ids
            ) - right_trim >= MIN_MATCHING_TOKENS and _has_base_character(head)
            if (left_matches or window_size >= len(left)) and (
                right_matches or window_size >= len(right)
            ):
                boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
                return np.concatenate(
                    [
                        left_ids[: len(left_ids) - left_trim],
                        boundary_ids,
                        right_ids[right_trim:],
                    ]
                )
            window_size *= 2


def bisect_text(text: str, most: int) -> list[str]:
    """Recursively split ``text`` in half until no chunk exceeds ``most`` characters."""
    if len(text) <= max(most, 1):
        return [text]
    return bisect_text(text[: len(text) // 2], most) + bisect_text(
        text[len(text) // 2 :], most
    )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> TokenizerCodec:
    """Return a cached codec so each worker reuses its parsed tokenizer and word cache across tasks."""
    return TokenizerCodec(definition)


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _halve_batch(most: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [bisect_text(text, most) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    return int(
        np.flatnonzero(first[:min_length] != second[:min_length]).min(
            initial=min_length
        )
    )


def _has_base_character(text: str) -> bool:
    """Check for a non-mark character. Normalization can reorder any run of marks, so windows must extend past it."""
    return any(
        not unicodedata.category(character).startswith("M") for character in text
    )


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding a text is equivalent to concatenating the token IDs of its words."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first in (regex_split, {"type": "Whitespace"}, {"type": "WhitespaceSplit"})
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
