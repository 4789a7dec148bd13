"""Byte-level BPE token counting using rank-synchronous merges over ragged arrays.

The distinct pre-tokens in a block of texts are concatenated into a single symbol array. Each iteration merges the
lowest-ranked pair of every pre-token in one vectorised step. Pre-tokens with no remaining merges are removed and their
symbol counts recorded. All operations are row-wise and require no shuffle.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, pre_tokenizers

from fitloom.llm import blocks
from fitloom.runtime.frames import ColumnOrName

# Split pattern of the byte-level pre-tokenizer: contractions, letters, digits, other characters and whitespace.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Regex engines disagree on whether recently added Unicode characters are letters, so use the tokenizer's own for those.
_NEW_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point from 256."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class BytePairCounter:
    """Counts tokens using a BPE merge table, which stores each symbol pair and its merged symbol in rank order."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    results: np.ndarray
    special: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str) -> "BytePairCounter":
        """Load a local ``tokenizer.json``. Reject anything but plain byte-level BPE to avoid incorrect counts."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        splitter = config.get("pre_tokenizer") or {}
        added = config["added_tokens"]
        unsupported = [
            model.get("type", "BPE") != "BPE" or config.get("normalizer"),
            splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or " " in token["content"]
                for token in added
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            np.array([vocab[character] for character in _bytes_to_unicode()], np.int32),
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            tuple(sorted((token["content"] for token in added), key=len, reverse=True)),
        )

    def count(self, text: ColumnOrName = "text") -> Column:
        """Count the tokens in each full text, returning 0 for null. Each special token counts as one token."""
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return blocks.apply_blocks(
            lambda texts: pa.array(broadcast.value._count_texts(texts)), "bigint", text
        )

    def _count_texts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = blocks.from_strings(texts)
        # A space after a visible ASCII character always starts a pre-token, so split at those spaces and run the
        # regex only on the distinct chunks.
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = blocks.to_string_array(data, boundaries).dictionary_encode()
        counts = self._count_chunks(chunks.dictionary.cast(pa.large_string()))
        return blocks.segment_sums(
            counts[chunks.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )

    def _count_chunks(self, chunks: pa.Array) -> np.ndarray:
        strings = chunks.to_numpy(zero_copy_only=False)
        splits = list(map(PRE_TOKEN.findall, strings))
        n_special = np.zeros(len(chunks), np.int64)
        needs_fallback = pc.match_substring_regex(chunks, _NEW_CHARACTER)
        for token in self.special:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        splitter = pre_tokenizers.Split(Regex(PRE_TOKEN.pattern), "isolated")
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.special)) or "(?!)"
        )
        for i in pc.indices_nonzero(needs_fallback).to_pylist():
            segments = special_pattern.split(strings[i])
            splits[i] = [
                pre_token
                for segment in segments
                for pre_token, _ in splitter.pre_tokenize_str(segment)
            ]
            n_special[i] = len(segments) - 1
        pre_tokens = pa.array(
            list(chain.from_iterable(splits)), pa.large_string()
        ).dictionary_encode()
        counts = self._surviving_symbols(*blocks.from_strings(pre_tokens.dictionary))
        offsets = blocks.sizes_to_offsets(
            np.fromiter(map(len, splits), np.int64, len(splits))
        )
        return (
            blocks.segment_sums(counts[pre_tokens.indices.to_numpy()], offsets)
            + n_special
        )

    @cached_property
    def _rank_of_pair(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair at each position. Unknown pairs get -1, which wraps to the uint32 max."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        return self._rank_of_pair.get_indexer(pairs).astype(np.uint32)

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols remaining in each byte sequence after all merges have been applied."""
        no_merge = np.iinfo(np.uint32).max
        sizes = np.diff(offsets)
        counts = sizes.copy()
        sequence_ids = np.arange(len(sizes))
        symbols = self.byte_symbols[data]
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(sequence_ids):
            ranks[offsets[1:] - 1] = no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != no_merge
            keep_mask = np.repeat(is_active, sizes)
            starts = np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & keep_mask)
            # Pairs overlap in a run such as "aaaa", so merge every other pair, starting from the left.
            starts = starts[
                blocks.local_indices(
                    blocks.run_offsets(starts - np.arange(len(starts)))
                )
                % 2
                == 0
            ]
            symbols[starts] = self.results[ranks[starts]]
            keep_mask[starts + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[starts] = is_stale[starts - 1] = True
            sizes = counts[sequence_ids] = sizes - np.diff(
                np.searchsorted(starts, offsets)
            )
            sequence_ids = sequence_ids[is_active]
            sizes = sizes[is_active]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            offsets = blocks.sizes_to_offsets(sizes)
            stale_idx = np.flatnonzero(is_stale[keep_idx])
            ranks[stale_idx] = self._ranks(symbols, stale_idx)
        return counts
