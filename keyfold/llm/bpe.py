"""BPE encoding and decoding for vocabularies with an end-of-word suffix.

The most frequent words in the corpus are encoded once and compiled into a finite-state transducer
(the lexicon), which every executor memory-maps. Tasks look up each distinct word of a batch in the
lexicon and fall back to BPE merges on a miss. The lexicon is only a cache and never affects the ids.
"""

from __future__ import annotations

import heapq
import json
import pathlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from keyfold.llm.corpus import text_or_empty
from keyfold.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from keyfold.session import limit_arrow_batch_size
from keyfold.sources.scratch import new_folder

LEXICON_WORDS = 100_000

# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHAR = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin text is already in NFC, and all Unicode tables agree on its letters and casing, except for the dotted I.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{12F}\x{131}-\x{24F}]"


class Vocabulary:
    """A lowercasing, byte-level BPE vocabulary with an end-of-word suffix, loaded from a ``tokenizers`` file."""

    def __init__(self, path: str):
        spec = json.loads(pathlib.Path(path).read_bytes())
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        if (
            not suffix
            or spec["decoder"]
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )
        vocab = model["vocab"]
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "added_tokens": [], "model": _EMPTY_BPE_MODEL})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._inner, self._last = (
            [vocab[char + ending] for char in _BYTE_TO_CHAR] for ending in ("", suffix)
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        self._pairs = pd.Index([left << 32 | right for left, right in self._merges])
        self._merged = np.array([merged_id for _, merged_id in self._merges.values()])
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_ids = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")
        self._unusual = "|".join(
            [_NON_LATIN_PATTERN, *(rf"\Q{token}\E" for token in special_tokens)]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self.tokens = list(map(id_to_token.get, range(max(id_to_token) + 1)))

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk (text delimited by ASCII whitespace) into normalized UTF-8 words."""
        needs_fallback = pc.match_substring_regex(chunks, self._unusual)
        lowercased = pc.utf8_lower(chunks)
        kinds = pc.if_else(
            needs_fallback, 2, pc.if_else(pc.utf8_is_alpha(lowercased), 0, 1)
        ).to_numpy()
        alphabetic = lowercased.filter(kinds == 0)
        mixed = lowercased.filter(kinds == 1)
        fallback = chunks.filter(kinds == 2)
        words_by_kind = [
            to_list_array(alphabetic.cast(pa.binary()), np.ones(len(alphabetic))),
            pa.array(
                map(self._word.findall, mixed.to_numpy(zero_copy_only=False)),
                pa.list_(pa.binary()),
            ),
            pa.array(
                map(self._any_words, fallback.to_numpy(zero_copy_only=False)),
                pa.list_(pa.binary()),
            ),
        ]
        return pa.concat_arrays(words_by_kind).take(
            np.argsort(np.argsort(kinds, kind="stable"))
        )

    def _any_words(self, chunk: str) -> list[bytes]:
        """Split a chunk using the tokenizer's own pipeline and Unicode tables, keeping special tokens intact."""
        words = []
        for index, segment in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(segment.encode())
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(segment)
                )
                words.extend(
                    bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in pre_tokens
                )
        return words

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per word.

        The lowest-ranked pair merges first, with ties going to the leftmost. Words with the same symbol count
        are vectorized as rows of a matrix, and after each merge are batched with the words one symbol shorter.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        byte_values = np.frombuffer(b"".join(words), np.uint8)
        offsets = sizes_to_offsets(lengths)
        symbols = np.take(self._inner, byte_values)
        symbols[offsets[1:] - 1] = np.take(self._last, byte_values[offsets[1:] - 1])
        fallback_indices = [
            i
            for i, word in enumerate(words)
            if len(word) > MAX_WORD_BYTES or word in self._special_ids
        ]
        sizes, lengths[fallback_indices] = lengths.copy(), 0
        for index in fallback_indices:
            ids = self._merge_alone(words[index])
            symbols[offsets[index] :][: len(ids)], sizes[index] = ids, len(ids)
        indices = rows = ranks = np.empty(0, np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            # Pad each row with a sentinel symbol that never merges.
            new_rows = np.pad(
                symbols[offsets[new_indices, None] + np.arange(length)],
                [(0, 0), (0, 1)],
                constant_values=-1,
            )
            indices = np.append(indices, new_indices)
            rows = np.append(rows, new_rows).reshape(-1, length + 1)
            ranks = np.append(
                ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])
            ).reshape(-1, length)
            done = ranks.min(axis=1) == len(self._merged)
            (
                symbols[offsets[indices[done], None] + np.arange(length)],
                sizes[indices[done]],
            ) = (rows[done, :-1], length)
            indices, (rows, ranks) = indices[~done], self._merge_best(
                rows[~done], ranks[~done]
            )
        return symbols[concat_ranges(offsets[:-1], sizes)].astype(np.int32), sizes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum rank plus one if it has no merge rule."""
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        ) % (len(self._pairs) + 1)

    def _merge_best(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's best pair and re-rank the two adjacent pairs.

        Returns the rows and ranks, flattened and with one element fewer per row.
        """
        row_idx = np.arange(len(rows))
        best_col = ranks.argmin(axis=1)
        merged_ids = rows[row_idx, best_col + 1] = self._merged[
            ranks[row_idx, best_col]
        ]
        ranks[row_idx, best_col - 1], ranks[row_idx, best_col + 1] = self._rank(
            np.stack([rows[row_idx, best_col - 1], merged_ids]),
            np.stack([merged_ids, rows[row_idx, best_col + 2]]),
        )
        keep_mask = np.arange(rows.shape[1]) != best_col[:, None]
        return rows[keep_mask], ranks[keep_mask[:, :-1]]

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode a special token, or a word long enough that a heap-based merge is more efficient."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        merges = self._merges
        ids = [
            None,
            *map(self._inner.__getitem__, word[:-1]),
            self._last[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merges[pair][0], pos, pair)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if (ids[pos], ids[right]) != pair:
                continue
            ids[pos], ids[right] = merges[pair][1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in merges:
                    heapq.heappush(heap, (merges[pair][0], left, pair))
        return [token_id for token_id in ids if token_id is not None]


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, matching ``tokenizers`` without added special tokens.

    ``docs`` is scanned twice: once to build a lexicon of the ``lexicon_words`` most frequent words, and
    once to encode. Null or empty text yields no tokens, and texts and words are never truncated. Rows
    are encoded independently. An existing ``token_ids`` column is replaced; all others are preserved.
    """
    spark = limit_arrow_batch_size(docs).sparkSession

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _Batch(batch.column(0), vocabulary).word_counts()

    @F.arrow_udf("binary")
    def build_lexicon(word_lists: pa.Array) -> pa.Array:
        words = pc.list_flatten(word_lists).to_pylist()
        return pa.array(
            [
                compile_lexicon(
                    dict(
                        zip(
                            words,
                            map(
                                tuple,
                                to_list_array(*vocabulary.merge(words)).to_pylist(),
                            ),
                        )
                    )
                )
            ]
        )

    batch_counts = docs.select(text_or_empty()).mapInArrow(
        count_words, "word binary, count long"
    )
    word_counts = (
        batch_counts.where(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top_words = (
        word_counts.where("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(lexicon_words)
    )
    folder = new_folder(spark, "lexicon")
    filename = f"{folder.name}.fst"
    folder.write_bytes(
        filename, top_words.select(build_lexicon(F.collect_list("word"))).first()[0]
    )
    folder.remove_at_exit()
    spark.sparkContext.addFile(folder.path(filename))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(SparkFiles.get(filename))
        for texts in batches:
            yield _Batch(texts, vocabulary).token_ids(lexicon)

    return docs.withColumn("token_ids", encode(text_or_empty()))


def with_decoded_text(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of space-separated tokens, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array yields an empty string. Rows are
    decoded independently. An existing ``decoded`` column is replaced; all others are preserved.
    """
    id_to_token = F.from_json(F.lit(json.dumps(vocabulary.tokens)), "array<string>")
    tokens = F.transform("token_ids", lambda token_id: F.get(id_to_token, token_id))
    return docs.withColumn("decoded", F.concat_ws(" ", tokens))


class _Batch:
    """A batch of texts, dictionary-encoded at two levels: texts into chunks, and chunks into words."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        chunks, self._chunk_numbers, self._chunks_per_text = _dictionary_encode(
            pc.ascii_split_whitespace(texts)
        )
        self._words, self._word_numbers, self._words_per_chunk = _dictionary_encode(
            vocabulary.words(chunks)
        )

    def word_counts(self) -> pa.RecordBatch:
        counts = np.bincount(
            self._word_numbers,
            np.repeat(np.bincount(self._chunk_numbers), self._words_per_chunk),
        )
        return pa.record_batch({"word": self._words, "count": counts.astype(np.int64)})

    def token_ids(self, lexicon: Lexicon) -> pa.ListArray:
        words = self._words.to_numpy(zero_copy_only=False)
        ids, sizes = lexicon.look_up(words.tolist())
        starts = sizes_to_offsets(sizes)[:-1]
        is_missing = sizes == 0
        merged_ids, sizes[is_missing] = self._vocabulary.merge(
            words[is_missing].tolist()
        )
        starts[is_missing] = len(ids) + sizes_to_offsets(sizes[is_missing])[:-1]
        ids = np.concatenate([ids, merged_ids])
        levels = (self._word_numbers, self._words_per_chunk), (
            self._chunk_numbers,
            self._chunks_per_text,
        )
        for indices, counts in levels:
            ids = ids[concat_ranges(starts[indices], sizes[indices])]
            offsets = sizes_to_offsets(sizes[indices])[sizes_to_offsets(counts)]
            starts, sizes = offsets[:-1], np.diff(offsets)
        return to_list_array(ids, sizes)


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct list elements, each element's dictionary index, and the list lengths."""
    encoded = pc.dictionary_encode(pc.list_flatten(lists))
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(lists).to_numpy(),
    )
