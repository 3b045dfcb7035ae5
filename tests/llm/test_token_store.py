"""Test that the token store returns exactly the token IDs produced by the tokenizers library."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
)
from tests.support import to_multiset, fail_first_task_attempt, read_table
from yearloom.frames import create_small_df
from yearloom.llm.encoding import Encoder, read_tokenizer
from yearloom.llm.perfect_hash import PerfectHash
from yearloom.llm.queries import stored_token_ids
from yearloom.llm.token_store import (
    TokenStore,
    read_all_tokens,
    read_tokens,
    write_tokens,
)
from yearloom.session import clone_session


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, count)
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized + b"more").numbers(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) < 4 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_and_caching_preserve_token_ids(name):
    tokenizer_json = read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    fragments = [
        *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,-sé日1",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, cache_slots=64)
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(100)
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ]
        assert actual == [encode_text(reference_tokenizer, text) for text in texts]


def test_every_document_round_trips_by_key(spark, tokenizer, tmp_path):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *map(prose, range(200))]
    keys = [
        -(2**63),
        2**63 - 1,
        *random.Random(0).sample(range(-(10**12), 10**12), len(texts) - 2),
    ]
    docs_df = fail_first_task_attempt(
        make_documents_df(session, zip(keys, texts)).select("doc_id", "text")
    )
    write_tokens(docs_df, str(tmp_path / "a store"), end_id=2, keys_per_part=10)

    store = TokenStore(str(tmp_path / "a store"))
    expected = {
        key: [*encode_text(tokenizer, text), 2]
        for key, text in sorted(zip(keys, texts))
    }
    assert {key: store.get(key).tolist() for key in keys} == expected
    assert [key for key in range(300) if store.get(key) is not None] == []

    shard_bytes = b"".join(
        (tmp_path / "a store" / name).read_bytes() for name in store.shard_files
    )
    assert len(store.shard_files) > 1
    assert np.frombuffer(shard_bytes, "<u2").tolist() == list(
        itertools.chain(*expected.values())
    )

    lookup_keys_df = create_small_df(
        session, [(key,) for key in [*keys, *keys, 7, None]], "doc_id bigint"
    )
    offsets = itertools.accumulate(map(len, expected.values()), initial=0)
    assert sorted(map(tuple, read_tokens(store, lookup_keys_df).collect())) == [
        (key, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (key, token_ids), offset in zip(expected.items(), offsets)
    ]


def test_stores_duplicate_keys_null_keys_and_32_bit_token_ids(
    spark, tokenizer, tmp_path
):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)])
    store = write_tokens(docs_df, str(tmp_path / "store"), end_id=70_000)
    assert to_multiset(store.catalog(spark)["doc_id", "n_tokens"]) == {
        (1, 2): 2,
        (None, 2): 1,
        (2, 1): 1,
    }
    assert store.get(1).tolist() == [*encode_text(tokenizer, "a"), 70_000]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path / "store"), end_id=2)


def test_full_scan_includes_rows_with_null_or_duplicate_keys(
    spark, tokenizer, tmp_path
):
    rows = [
        (None, "b"),
        (None, "b"),
        (1, "a c"),
        (1, "a c"),
        (1, "a c"),
        (2, None),
        (3, "d"),
    ]
    store = write_tokens(
        make_documents_df(spark, rows[::-1]), str(tmp_path / "store"), end_id=2
    )
    encoded_docs = [
        np.array([*encode_text(tokenizer, text), 2], "<u4") for _, text in rows
    ]
    assert to_multiset(read_all_tokens(spark, store)) == to_multiset(
        (key, offset, len(token_ids), token_ids.tobytes())
        for (key, _), offset, token_ids in zip(
            rows, [0, 2, 4, 7, 10, 13, 14], encoded_docs
        )
    )


def test_empty_store_returns_no_tokens(spark, tmp_path):
    store = write_tokens(documents(spark, []), str(tmp_path / "store"), end_id=2)
    assert store.get(0) is None
    assert read_tokens(store, documents(spark, ["a"])).collect() == []
    assert read_all_tokens(spark, store).collect() == []


def test_truncated_shard_raises_error(spark, tmp_path):
    store = write_tokens(
        documents(spark, [prose(1)]), str(tmp_path / "store"), end_id=2
    )
    os.truncate(tmp_path / "store" / store.shard_files[0], 10)
    with pytest.raises(OSError, match="shorter"):
        store.get(0)


def test_sample_corpus_checksums_match_reference(spark, tokenizer, small_dir):
    expected, offset = [], 0
    for row in sorted(
        read_table(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*encode_text(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(stored_token_ids(spark, small_dir)) == to_multiset(expected)
