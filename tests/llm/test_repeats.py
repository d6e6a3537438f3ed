"""Check induced suffix sorting against Python's sort, and repeat detection against brute-force window counts."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from planchet.llm.induced_sort import iter_suffixes_descending
from planchet.llm.repeats import (
    ShardingConfig,
    find_repeats,
    strip_repeated_bytes,
    remove_repeats,
)
from planchet.llm.spill import BucketQueue, Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize("seed", range(40))
def test_suffix_order_and_lcp_match_naive_sort(seed, tmp_path):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"abc\0", b"abcdefg\xff", bytes(range(256))])
    pattern = bytes(rng.choices(alphabet, k=rng.randint(1, 40)))
    text = b"".join(
        rng.choice([pattern, pattern[:5] * 3, bytes(rng.choices(alphabet, k=9))])
        for _ in range(seed % 9)
    )
    max_lcp = rng.choice([1, 3, 20, 300])
    workspace = (
        Workspace(str(tmp_path), memory_bytes=64, block=16) if seed % 2 else Workspace()
    )

    blocks = iter_suffixes_descending(
        np.frombuffer(text + bytes(max_lcp), np.uint8), max_lcp, workspace
    )
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [pair for starts, lcps in blocks for pair in zip(starts, lcps)] == [
        (
            len(text) - len(suffix),
            min(max_lcp, len(os.path.commonprefix([previous, suffix]))),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


def test_shard_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = generate_text(0, 200_000).encode()
    padded = np.frombuffer(text + bytes(50), np.uint8)
    workspace = Workspace(str(tmp_path), 1 << 16, block=1 << 13)
    tracemalloc.start()
    try:
        block_prefixes, count = [], 0
        for starts, _ in iter_suffixes_descending(padded, 50, workspace):
            block_prefixes.append(text[starts[0] : starts[0] + 50])
            count += len(starts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == len(text) and block_prefixes == sorted(block_prefixes, reverse=True)
    assert peak_bytes < 3 * len(text)


def test_bucket_queue_preserves_order_across_spills(tmp_path):
    queue = BucketQueue(Workspace(str(tmp_path), memory_bytes=100), priorities=3)
    for start in range(0, 300, 5):
        queue.push(start % 3, np.arange(start, start + 5))
    popped = [*queue.pop(1, enough=7), *queue.pop(1)]
    queue.close()
    assert popped == [item for item in range(300) if (item - item % 5) % 3 == 1]


def brute_force_repeats(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, [match.span() for match in re.finditer(b"x+", mask)], remaining


def make_rows_with_repeats():
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 300).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, seed) + passage + generate_text(-seed, 30)
            for seed in range(10, 40)
        ),
    ]
    texts += [
        f"1{ascii_text[:200]}2",
        f"3{ascii_text[:200]}4",
        f"1{ascii_text[300:499]}2",
        f"3{ascii_text[300:499]}4",
    ]
    texts += [
        ascii_text[600:750],
        ascii_text[750:900],
        f"<{ascii_text[600:900]}>",
        f"{ascii_text[1000:1250]}|{ascii_text[1000:1250]}",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        generate_text(3, 8000),
        generate_text(3, 8000).replace("ab ", "ba "),
    ]
    duplicate_id_rows = [(900, generate_text(4, 50))] * 2 + [
        (900, generate_text(5, 50)),
        (None, generate_text(6, 50)),
        (None, generate_text(7, 50) + passage),
    ]
    return [*enumerate(texts), *duplicate_id_rows]


@pytest.mark.parametrize(
    "size, sharding",
    [
        (200, ShardingConfig()),
        (200, ShardingConfig(shard_bytes=50_000, leader_bytes=1000)),
        (7, ShardingConfig()),
    ],
    ids=["plain", "crowded leaders", "short windows"],
)
def test_find_repeats_matches_brute_force(scattered, size, sharding):
    repeats_df = find_repeats(
        make_documents_df(scattered, make_rows_with_repeats()), size, sharding
    )
    rows = repeats_df.select(
        "doc_id", "repeats", strip_repeated_bytes(col("text"), col("repeats"))
    ).collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in rows
    ]
    assert_same_rows(actual, brute_force_repeats(make_rows_with_repeats(), size))


def test_remove_repeats_preserves_character_boundaries_and_clean_documents(spark):
    shared = "0123456789"
    docs_df = make_documents_df(
        spark, [f"one {shared}é.", f"two,{shared}è!", f"\n{shared} ", "clean", None, ""]
    )
    cleaned_df = remove_repeats(docs_df, min_bytes=10)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (0, "one .", 5),
        (1, "two,!", 5),
        (3, "clean", 5),
        (4, None, None),
        (5, "", 0),
    ]
    assert_same_rows(
        cleaned_df.collect(),
        [row + ("extra",) * (len(docs_df.columns) - 3) for row in expected],
    )
