import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from keyfold.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path("word_bpe_49k.json")


def make_edge_case_texts():
    rng = random.Random(0)
    code_points = [
        *range(0x3100),
        *rng.sample(range(0x3100, 0xD800), 2000),
        *rng.sample(range(0xE000, 0x20000), 4000),
    ]
    fragments = [
        "'s",
        "'LL",
        "'",
        "!",
        "a",
        "E",
        "́",
        "Σ",
        "İ",
        "1",
        "½",
        " ",
        "\xa0",
        "<|endoftext|>",
        "<|",
        "</w>",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(f"{chr(code)} A{chr(code)}b" for code in code_points[start::50])
            for start in range(50)
        ),
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
        *(
            "ΟΔΟΣ ΟΔΟΣ.",
            "<|ENDOFTEXT|> <|startoftext|>x",
            "ab" * 20_000,
            "a" * 999,
            "!" * 100 + " " + "!" * 100,
        ),
    ]


@pytest.mark.parametrize("lexicon_words", [0, 300, 100_000])
def test_encoding_and_decoding_match_reference_for_any_lexicon_size(
    spark, path, lexicon_words
):
    texts = make_edge_case_texts()
    reference_tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(path)
    docs = with_conflicting_columns(frame(spark, [(None, text) for text in texts]))
    round_trip_df = with_decoded_text(
        with_token_ids(docs, vocabulary, lexicon_words), vocabulary
    )
    rows = collect_sorted_tuples(round_trip_df, "text", "token_ids", "decoded")
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (
            ids == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_decoding_skips_invalid_token_ids(spark, path):
    df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), (None,), ([],)], "token_ids array<int>"
    )
    assert collect_sorted_tuples(
        with_decoded_text(df, Vocabulary(path)), "decoded"
    ) == [("",), ("",), ("a</w> <|endoftext|>",)]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(get_vocabulary_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark, path):
    assert with_token_ids(frame(spark, []), Vocabulary(path)).isEmpty()


def make_fst_lexicon(tmp_path, entries):
    (tmp_path / "words.fst").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "words.fst"))


def test_lexicon_lookup_matches_only_compiled_words(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\0\xff", k=rng.randrange(1, 7))) for _ in range(3000)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randrange(1, 4))) for word in words[::2]
    }
    ids, sizes = make_fst_lexicon(tmp_path, entries).look_up(words)
    assert [tuple(chunk) for chunk in np.split(ids, np.cumsum(sizes)[:-1])] == [
        entries.get(word, ()) for word in words
    ]


def test_lexicon_shares_arcs_for_common_suffixes(tmp_path):
    stems = {b"b": 1, b"c": 2, b"d": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    assert (
        make_fst_lexicon(tmp_path, entries).arcs
        == len("bcd") + len("ing") + len("ed") + 1
    )
