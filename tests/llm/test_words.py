"""Tests comparing tokenisation and span removal on text blocks with plain string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from merchflow.llm.blocks import block_slices
from merchflow.llm.words import WHITESPACE, Texts
from tests.llm.corpus import spaced_words

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t\0\x1c\xa0\N{WINE GLASS}", max_size=9),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenisation_of_sliced_block_matches_regex(texts):
    words = Texts.of(pa.array(["left out", *texts], pa.string())[1:]).words(WHITESPACE)
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(spaced_words, texts))


@given(TEXTS)
@settings(database=None, deadline=None)
def test_spans_use_code_point_offsets_and_do_not_merge_across_texts(texts):
    block = Texts.of(pa.array(texts, pa.string()))
    words = block.words(WHITESPACE)
    starts, ends = block.merged(words.starts.repeat(2), words.ends.repeat(2))
    remaining_texts = block.without(starts, ends).to_arrow().to_pylist()
    for text, spans, remaining_text in zip(
        texts, block.span_lists(starts, ends).to_pylist(), remaining_texts, strict=True
    ):
        assert [
            text[span["start"] : span["end"]].lower() for span in spans
        ] == spaced_words(text)
        assert remaining_text == "".join(
            character for character in text or "" if character in " \n\t"
        )


def test_block_slices_respect_byte_limit_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "e" * 99, "f", "g"])
    assert [(block.start, block.stop) for block in block_slices(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
