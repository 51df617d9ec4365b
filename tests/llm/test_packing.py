"""Tests for tokenization and sequence packing, using exact round trips and a bin-by-bin reference implementation."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from platecast.llm import queries, tokens
from platecast.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_rows,
    get_dataset_dir,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's  ΟΔΟΣ é ́x\x0b12\x1f3 😀",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x" * 3000,
]


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_chunks(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), max_length)
        chunks.update(
            (
                doc_id,
                start // max_length,
                start,
                ids[start : start + max_length].tobytes(),
            )
            for start in starts
        )
    return chunks


def first_fit_decreasing(sizes: list[int], capacity: int) -> int:
    bin_loads = np.zeros(len(sizes), int)
    for size in sorted(sizes, reverse=True):
        bin_loads[(bin_loads + size <= capacity).argmax()] += size
    return np.count_nonzero(bin_loads)


def pack_into_bins(sizes: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(sizes, minlength=capacity + 1))
    return [
        sorted(pattern.elements(), reverse=True)
        for pattern, num_bins in plan
        for _ in range(num_bins)
    ]


def test_swaps_smallest_item_for_better_fitting_pair():
    # Greedy packing alone would need three bins: [5, 4], [3, 3, 3] and [2].
    assert pack_into_bins([5, 4, 3, 3, 3, 2], 10) == [[5, 3, 2], [4, 3, 3]]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_bin_by_bin_packing(seed):
    rng = random.Random(seed)
    unpacked = sorted(rng.choices(rng.sample(range(1, 41), 8), k=120), reverse=True)
    for planned_bin in pack_into_bins(unpacked, 40):
        greedy_bin, remaining = [], []
        for size in unpacked:
            (greedy_bin if sum(greedy_bin) + size <= 40 else remaining).append(size)
        swap_totals = [
            sum(greedy_bin[:-1]) + sum(pair)
            for pair in itertools.combinations(remaining, 2)
            if len(greedy_bin) > 1
        ]
        assert sum(planned_bin) == max(
            total for total in (sum(greedy_bin), *swap_totals) if total <= 40
        )
        for size in planned_bin:
            unpacked.remove(size)
    assert not unpacked


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_all_documents(name, by_word, shuffling):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *(generate_text(n, n % 40) for n in range(200)),
            ]
        )
    ]
    rows += [
        (900, generate_text("long", 20_000)),
        *[(901, generate_text("copy", 9))] * 70,
        (None, "no id"),
    ]
    documents_df = create_documents_df(shuffling, rows)
    chunks_df = tokens.tokenize_to_pieces(
        documents_df, get_tokenizer_path(name), end_id=1, max_length=64, by_word=by_word
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 64)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    assert actual == brute_force_chunks(rows, get_tokenizer_path(name), 64)
    total_bytes = sum(len(chunk[3]) for chunk in actual.elements())
    assert (
        sum(map(len, sequences.values())) == total_bytes
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= first_fit_decreasing(
        [len(chunk[3]) // 4 for chunk in actual.elements()], 64
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    symbols = [*"aSsÉéßÿµİJ×÷.,;:!?'-1 \t\n", "\u030c", "\xa0", "'ll", "<|endoftext|>"]
    texts = pa.array(["".join(rng.choices(symbols, k=40)) for _ in range(3000)])
    encoder = tokens._CachingEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    assert encoder.by_word(texts).equals(encoder.by_text(texts))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder = tokens._CachingEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    for seed in range(5):
        texts = pa.array(
            ["skipped", generate_text(seed, 300), "", generate_text(0, 300)]
        )[1:]
        assert encoder.by_word(texts).equals(encoder.by_text(texts))


def test_unpackable_chunks_get_null_offset(table):
    chunks_df = table(
        "doc_id long, piece int, length long",
        (1, 0, None),
        (2, 0, 0),
        (3, 0, 11),
        (None, None, 10),
    )
    offsets = {row.length: row.offset for row in pack_pieces(chunks_df, 10).collect()}
    assert offsets == {None: None, 0: None, 11: None, 10: 0}


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.build_default_token_pieces(create_documents_df(spark, [])), 64
        ).collect()
        == []
    )


def test_query_packs_dataset_documents_near_optimally(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(get_dataset_dir("sf0.01"), "documents")
    ]
    chunks = brute_force_chunks(rows, get_tokenizer_path(), 4096)
    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in chunks
    ]
    packed_pdf = (
        queries.best_fit_packing(spark, get_dataset_dir("sf0.01"))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    lengths = packed_pdf.groupby("sequence_id").length
    assert (
        packed_pdf.offset == lengths.cumsum() - packed_pdf.length
    ).all() and lengths.sum().max() == 4096
    assert len(lengths) <= packed_pdf.length.sum() / 4096 + 2
