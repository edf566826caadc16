import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm import batches
from barvault.llm.tokens import TokenizedTexts
from tests.llm.corpora import split

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\x0b\x00\xa0é😀", max_size=60), max_size=8
)
hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokens = TokenizedTexts(pa.array(texts, pa.string()))
    actual = [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert actual == [word for text in texts for word in split(text)]
    assert tokens.counts.tolist() == [len(split(text)) for text in texts]


@hypothesis_settings
@given(TEXTS, st.integers(1, 4), st.integers(0, 1))
def test_fingerprints_are_equal_iff_ngrams_are_equal(texts, width, lane):
    ngrams, fingerprints = [], []
    for batch in (texts, texts[::-1]):
        tokens = TokenizedTexts(pa.array(batch, pa.string()))
        fingerprints += tokens.fingerprints(
            tokens.windows(width)[0], width, lane
        ).tolist()
        for words in map(split, batch):
            ngrams += [
                tuple(words[i : i + width]) for i in range(len(words) - width + 1)
            ]
    assert (
        len(set(ngrams))
        == len(set(fingerprints))
        == len(set(zip(ngrams, fingerprints, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    swapped = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert len(set(TokenizedTexts(pa.array(variants + swapped)).hashes.tolist())) == 102


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=6))
def test_to_distinct_lists_deduplicates_within_each_list(lists):
    values = np.array([value for sublist in lists for value in sublist], dtype=np.int64)
    lengths = np.array([len(sublist) for sublist in lists], dtype=np.int64)
    assert batches.to_distinct_lists(values, lengths).to_pylist() == [
        sorted(set(x)) for x in lists
    ]


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = ["abcdef", None, "ghijk", "x" * 50, "", "yz"]
    chunks = batches.iter_text_chunks([pa.record_batch({"text": texts})])
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
