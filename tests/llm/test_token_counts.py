"""Test token counts against the Hugging Face tokenizers library."""

import os
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from closebook.llm import token_counts
from closebook.llm.recipe import TOKENIZER_FILE
from closebook.llm.token_counts import (
    BpeMerges,
    TokenCounter,
    count_tokens,
    count_bpe_tokens,
    read_tokenizer,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    odd_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, c = b"abc"
    assert (
        count_bpe_tokens(b"abc", BpeMerges([(b, c, 256), (a, b, 257), (257, c, 258)]))
        == 2
    )
    assert (
        count_bpe_tokens(
            b"aaab", BpeMerges([(a, a, 256), (a, b, 257), (256, 257, 258)])
        )
        == 1
    )
    assert count_bpe_tokens(b"", BpeMerges([])) == 0


def test_counts_match_library_for_edge_case_texts(path, library_counts, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 50)
    rng = Random(9)
    fragments = [
        "the",
        "Ünï",
        "'s",
        "'LL",
        "2025",
        "½",
        "!!!",
        "日本語",
        "🙂",
        "e\u0301",
        "<|endoftext|>",
        "<|endoftext",
    ]
    fragments += [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u200b",
        "\x00",
        "aaaaaaa",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5_000)
    ]
    counter = TokenCounter(*read_tokenizer(path))
    assert (
        list(map(counter.count, texts)) == library_counts(texts) and len(counter) <= 50
    )
    assert counter.count_all(pa.array(texts)[3:]).tolist() == library_counts(texts[3:])


@pytest.mark.parametrize("texts", [[], [""], ["", ""], ["", "a", "", " ", ""]])
def test_count_all_handles_empty_and_tiny_batches(path, library_counts, texts):
    assert TokenCounter(*read_tokenizer(path)).count_all(
        pa.array(texts, pa.string())
    ).tolist() == library_counts(texts)


@pytest.mark.parametrize("special", ["<end of text>", "STOP"])
def test_special_tokens_match_across_and_within_words(path, special):
    tokenizer = Tokenizer.from_file(path)
    text = f"one{special}two {special} three"
    tokenizer.add_special_tokens([special])
    counter = TokenCounter(read_tokenizer(path)[0], [special])
    assert counter.count_all(pa.array([text])).tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False))
    ]


def test_counts_match_library_across_unicode_versions(path, library_counts):
    texts = [
        f"a{chr(codepoint)}'s {chr(codepoint)}1"
        for codepoint in [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 23)]
    ]
    counter = TokenCounter(*read_tokenizer(path))
    assert (
        list(map(counter.count, texts))
        == counter.count_all(pa.array(texts)).tolist()
        == library_counts(texts)
    )


def test_count_tokens_handles_edge_case_rows(corpus, library_counts):
    texts = [row[1] for row in odd_documents()]
    result_df = count_tokens(
        with_clashing_columns(corpus(odd_documents())), TOKENIZER_FILE
    )
    assert Counter(result_df.select("text", "n_tokens").collect()) == Counter(
        zip(texts, library_counts(texts))
    )
    assert_clashing_columns_preserved(result_df, but=("n_tokens",))
    assert count_tokens(corpus([]), TOKENIZER_FILE).collect() == []


def test_rejects_non_byte_level_tokenizer(corpus):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus([]), "word_bpe_49k.json")
