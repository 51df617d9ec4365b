"""Tests for passage deduplication against a brute-force count of all byte windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from platecast.llm import queries, suffix_sort
from platecast.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_rows,
    get_dataset_dir,
)


def brute_force_suffix_dedup(texts: list[str | None], window: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in encoded
        for start in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed[start : start + window] = True
        spans = np.flatnonzero(np.diff(np.pad(removed, 1))).reshape(-1, 2).tolist()
        results.append(
            (
                len(text),
                tuple(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def remove_byte_spans(text: str | None, spans: tuple) -> str:
    encoded = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), None]
    return "".join(
        encoded[start:end].decode(errors="ignore")
        for start, end in zip(offsets[::2], offsets[1::2])
    )


@pytest.mark.parametrize(("window", "group_pieces"), [(40, 1000), (13, 6)])
def test_removed_bytes_match_brute_force(window, group_pieces, shuffling):
    rng = random.Random(window)
    passage = generate_text("passage", 30)
    digits = "".join(f"{n:03}" for n in range(100, 200))
    texts = [
        *(
            generate_text(n, n % 9)
            + passage[n % 5 : 150 - n % 7]
            + generate_text(-n, n % 4)
            for n in range(60)
        ),
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)),
        *[generate_text("copy", 40)] * 30,
        *(f"<{digits[:window]}>", f"[{digits[:window]}]"),
        *(f"<{digits[99:][: window - 1]}>", f"[{digits[99:][: window - 1]}]"),
        *(
            digits[200:][: window // 2],
            digits[200:][window // 2 : window],
            digits[200:][:window],
        ),
        *("z" * window, "y" * (window + 1), "start " + "xq " * 50_000 + "end"),
        *(
            "é" + "w" * window + "é",
            "©" + "w" * window + "è",
            "a😀" + "v" * window + "😀",
            "b🨀" + "v" * window + "😁",
        ),
        *(
            generate_text("long", 30_000) + generate_text("long", 200),
            None,
            "",
            "short",
            "short",
        ),
    ]
    ids = [*range(len(texts)), 3, None, 7]
    texts += [texts[3], generate_text("no id", 50), generate_text("id used twice", 50)]
    deduped_df = remove_repeated_passages(
        create_documents_df(shuffling, zip(ids, texts)),
        window,
        group_pieces=group_pieces,
    )
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept), r.text)
        for r in deduped_df.collect()
    )
    expected = zip(ids, texts, brute_force_suffix_dedup(texts, window))
    assert actual == Counter(
        (key, *result, remove_byte_spans(text, result[1]))
        for key, text, result in expected
    )


def assert_valid_suffix_array(
    data: bytes, starts: list[int], lengths: list[int], group_sizes: list[int]
) -> None:
    order, lcp = suffix_sort.sort_suffixes(
        np.frombuffer(data, np.uint8), *map(np.array, (starts, lengths, group_sizes))
    )
    suffixes = [
        (group, data[s : s + n])
        for group, s, n in zip(
            np.repeat(range(len(group_sizes)), group_sizes), starts, lengths
        )
    ]
    assert order.tolist() == sorted(range(len(starts)), key=suffixes.__getitem__)
    for index, next_index, actual_lcp in zip(order, order[1:], lcp[1:]):
        (group, suffix), (next_group, next_suffix) = (
            suffixes[index],
            suffixes[next_index],
        )
        expected_lcp = next(
            (n for n, (a, b) in enumerate(zip(suffix, next_suffix)) if a != b),
            min(len(suffix), len(next_suffix)),
        )
        assert actual_lcp == (expected_lcp if group == next_group else -1)


def test_suffixes_are_sorted_within_groups():
    rng = random.Random(1)
    starts = [rng.randrange(500) for _ in range(300)]
    lengths = [rng.randint(0, 500 - start) for start in starts]
    assert_valid_suffix_array(
        bytes(rng.choices([0, 1, 255], [8, 1, 1], k=500)),
        starts,
        lengths,
        [1, 2, 3, 64, 230],
    )


def test_hash_collision_is_detected_and_resolved():
    # A Thue-Morse string and its complement have the same polynomial hash under every odd base.
    thue_morse = bytes(n.bit_count() % 2 for n in range(2048))
    data = bytes(1 - bit for bit in thue_morse) + thue_morse
    starts = np.array([0, 2048])
    lengths = np.array([2048, 2048])
    hashed = suffix_sort._HashedSuffixes.of(
        suffix_sort._SuffixComparator(np.frombuffer(data, np.uint8), starts, lengths), 0
    )
    assert hashed.common_extension(np.array([0]), np.array([1])) == [2048]
    assert_valid_suffix_array(data, [0, 2048], [2048, 2048], [2])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    documents = read_rows(get_dataset_dir("sf0.001"), "documents")
    results = brute_force_suffix_dedup([row["text"] for row in documents], 400)
    expected_stats = [
        (
            row["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for row, (size, spans, retained_bytes) in zip(documents, results)
    ]
    expected_texts = [
        remove_byte_spans(row["text"], spans)
        for row, (_, spans, _) in zip(documents, results)
    ]
    actual_df = queries.suffix_array_dedup(spark, get_dataset_dir("sf0.001"))
    assert sorted(actual_df.collect()) == sorted(
        (*stats, text) for stats, text in zip(expected_stats, expected_texts)
    )
