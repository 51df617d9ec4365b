"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from platecast.llm.buffers import (
    chunk_batches,
    counts_to_offsets,
    counts_to_run_ids,
    counts_to_run_positions,
)
from platecast.llm.steps import text_or_empty

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# A plain word consists of these Latin letters, optionally followed by these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"

_REMEMBERED_BYTES = 64 << 20
_TEXT_BYTES_PER_STEP = 7 << 20
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def tokenize_to_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_length: int,
    by_word: bool = False
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` (the token offset within the document), ``length`` and
    ``ids``, packed as little-endian unsigned 32-bit integers. ``tokenizer_path`` is a local file for the ``tokenizers``
    library, whose contents are broadcast to the executors.

    Set ``by_word`` for an uncased tokenizer that drops whitespace, splits on it and before punctuation, and adds no
    prefix or suffix to a word. Each worker then encodes every distinct word once and caches up to 64 MB of results,
    which produces the same ids several times faster.

    Null or empty text yields a single piece containing only ``end_id``. Null or duplicate document ids get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """
    # Workers reuse a broadcast value across tasks, so the encoder that the first task adds to it is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for chunk in chunk_batches(batches, "text", _TEXT_BYTES_PER_STEP):
            encoded = (
                encoder.by_word(chunk["text"])
                if by_word
                else encoder.by_text(chunk["text"])
            )
            yield _pieces(chunk["doc_id"], encoded, end_id, max_length)

    texts_df = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: str):
        # Import lazily so that operators that need no tokenizer work without the library installed.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def by_text(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ],
            _TOKEN_IDS_TYPE,
        )

    def by_word(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._in_two_parts(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _in_two_parts(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids. Plain words are lowercased and looked up separately from their punctuation."""
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.binary_length(pc.ascii_rtrim(suffixes, _PUNCTUATION)), 0)
        normalized_words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        parts = pa.concat_arrays(
            [
                normalized_words,
                pc.if_else(is_plain, suffixes, pa.scalar("", words.type)),
            ]
        ).dictionary_encode()
        ids = self._recall(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.LargeListArray.from_arrays(ids.offsets[::2], ids.values)

    def _recall(self, distinct_words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of ``distinct_words``, encoding and caching any cache misses.

        Frequent words tend to be cached first, so a full cache evicts its newer half.
        """
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )

        # Skip normalisation and pre-tokenization for a-z words: they change nothing and cost more than the model.
        is_ascii_lower = (
            pc.binary_length(
                pc.ascii_ltrim(distinct_words, string.ascii_lowercase)
            ).to_numpy()
            == 0
        )
        word_arrays = [self._words]
        id_arrays = [self._ids]
        for tokenizer, mask in (
            (self._bare_model, is_ascii_lower),
            (self._tokenizer, ~is_ascii_lower),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, word_arrays)) + np.arange(len(misses))
            word_arrays.append(distinct_words.take(misses))
            id_arrays.extend(_encode_words(tokenizer, word_arrays[-1]))
        self._words, self._ids = pa.concat_arrays(word_arrays), pa.concat_arrays(
            id_arrays
        )
        return self._ids.take(cache_indices)


def _encode_words(
    tokenizer: "Tokenizer", words: pa.Array
) -> Iterator[pa.LargeListArray]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        yield pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _pieces(
    doc_ids: pa.Array, encoded: pa.LargeListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = counts_to_run_ids(piece_counts)
    piece_indices = counts_to_run_positions(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(piece_lengths)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
