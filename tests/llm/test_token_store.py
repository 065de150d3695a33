import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import make_df, collect_values
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tickloom.llm import addressable_codes as codes
from tickloom.llm import token_store
from tickloom.llm.tokenizing import WordEncoder


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(0, 99))
def test_codes_round_trip_with_sequential_and_random_access(count, bits, seed):
    rng = np.random.default_rng(seed)
    ids = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    levels = codes.encode(ids)
    positions = rng.permutation(count)
    assert np.array_equal(codes.decode(levels, count), ids)
    assert np.array_equal(codes.decode_ids_at(levels, positions), ids[positions])


def test_zipf_distributed_ids_compress_below_one_byte_each():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 2**16 - 1).astype(
        np.uint32
    )
    levels = codes.encode(ids)
    encoded_size = sum(
        len(level[field]) for level in levels for field in ("chunks", "more", "ranks")
    )
    assert len(levels) > 1 and encoded_size < len(ids)


def test_word_encoder_matches_full_text_tokenization(word_tokenizer):
    encoder = WordEncoder(Path(word_tokenizer).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(word_tokenizer)
    fragments = [
        *"aStÉßİΣ7'.,!#<|>\" \n\x1c\x85\u00a0\u0301\u0338",
        "<|endoftext|>",
        "re",
        "\u0958",
    ]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join) | st.text()
        )
    )
    def check_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
            expected, []
        )

    check_matches_tokenizer()


def test_word_encoder_rejects_whitespace_preserving_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(
            Path(word_tokenizer).with_name("byte_bpe_50k.json").read_text("utf-8")
        )


@pytest.mark.parametrize("by_word", [True, False])
def test_store_round_trips_with_full_scan_and_position_lookup(
    spark, many_partitions, word_tokenizer, tmp_path, by_word
):
    random = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(random, random.randrange(300))) for _ in range(40)),
    ]
    rows = [
        (None, "first"),
        *enumerate(texts),
        (99, "again"),
        (99, "again"),
        (99, "other"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, random.sample(rows, len(rows)))
    token_store.write_tokens(
        docs, str(tmp_path), word_tokenizer, 2, by_word=by_word, segment_tokens=700
    )

    tokenizer, expected, corpus_tokens = Tokenizer.from_file(word_tokenizer), [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                len(corpus_tokens),
                len(ids),
                zlib.crc32(np.array(ids, "<u4")),
                ids,
            )
        )
        corpus_tokens += ids
    actual_df = token_store.read_documents(spark, str(tmp_path)).orderBy("start")
    assert collect_values(actual_df, *actual_df.columns) == expected

    valid_positions = [*range(0, len(corpus_tokens), 7), len(corpus_tokens) - 1]
    positions_df = make_df(
        spark,
        "position long",
        [(pos,) for pos in (*valid_positions, 0, -1, None, len(corpus_tokens))],
    )
    actual_tokens = collect_values(
        token_store.read_tokens_at(positions_df, str(tmp_path)), "position", "token_id"
    )
    assert sorted(actual_tokens) == [
        (pos, corpus_tokens[pos]) for pos in sorted(set(valid_positions))
    ]
