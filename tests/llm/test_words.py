import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace
from tickloom.llm.shingles import compute_shingle_sets
from tickloom.llm.words import TokenizedTexts, split_batches

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé漢 \n\x00", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_normalized_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), between_spaces=True)
    expected = [
        word.replace("A", "a") for text in texts for word in split_on_whitespace(text)
    ]
    assert tokenized.counts.tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(tokenized.hashes, expected)))
        == len(set(tokenized.hashes))
        == len(set(expected))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_set_sizes_match_python_sets(texts, width):
    _, bounds = compute_shingle_sets(pa.array(texts, pa.string()), width)
    for text, size in zip(texts, bounds[1:] - bounds[:-1], strict=True):
        words = split_on_whitespace(text and text.replace("A", "a"))
        starts = range(max(len(words) - width + 1, bool(words)))
        assert size == len({tuple(words[i : i + width]) for i in starts})


def test_offsets_are_code_point_indices_into_original_text():
    texts = ["İİ “Quoted”—word", None, "\U0001f600 ¿Qué? a_b"]
    tokenized = TokenizedTexts(pa.array(["skipped", *texts]).slice(1))
    starts, ends = tokenized.offsets(list(range(len(tokenized.hashes))))
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(tokenized.owners(), starts, ends)
    ]
    assert actual == ["İİ", "Quoted", "word", "\U0001f600", "Qué", "a", "b"]


def test_split_batches_keeps_every_text_intact():
    batches = list(
        split_batches([pa.record_batch({"text": EDGE_CASE_TEXTS * 3})], size=100)
    )
    assert len(batches) > 2
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS * 3
