from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetide.llm import jobs
from pricetide.llm.bpe import compile_encoder, decode_documents, encode_documents
from pricetide.llm.transducer import Transducer, compile_lexicon
from pricetide.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    index_by_id,
    make_documents,
    generate_text,
    read_table_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples, values

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Synthetic texts covering edge cases in normalization, pre-tokenization and BPE merges.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's 1,234.5 o'CLOCK!!",
    "ΟΔΟΣ İstanbul ǅ ẞ",
    "e\u0301 \u0301e",
    "a\u00a0 b\u2003 c\x1c d\x85 e",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "日本語。\n次 \U0001f469\u200d\U0001f52c \x00",
    "  two  spaces \r\n\r\n tabs\t\t ",
    "a" * 47,
    "a" * 48,
    "a" * 49,
    "ab" * 40_000,
    generate_text(1, 3000).replace(" ", ""),
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    common = [*"aeth'sSÉ1.,! \n\t\u00a0\u0301", " ", " ", "the ", "<|endoftext|>"]
    rare = [chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x20000)]]
    return [
        "".join(rng.choice(rare if rng.random() < 0.2 else common) for _ in range(200))
        for _ in range(count)
    ]


def test_job_matches_reference_tokenizer(spark, holed_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    actual = index_by_id(jobs.token_round_trips(spark, holed_dir))
    for document in read_table_rows(holed_dir):
        ids = tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert actual.pop(document["doc_id"])[1:] == (len(ids), *digests)
    assert not actual


@pytest.mark.parametrize(
    "name, lexicon_words", [(WORD_BPE, 100_000), (WORD_BPE, 0), (BYTE_BPE, 50)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, name, lexicon_words):
    texts = [*EDGE_CASE_TEXTS, *random_texts(500), generate_text(2, 400_000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    encoder = compile_encoder(docs_df, tokenizer_path(name), lexicon_words)
    actual = index_by_id(
        decode_documents(encode_documents(docs_df, encoder), encoder.vocabulary)
    )
    for i, text in enumerate(texts):
        assert (
            actual[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[i].text == tokenizer.decode(
            actual[i].ids, skip_special_tokens=False
        )
        assert name == WORD_BPE or actual[i].text == (text or "")


def test_handles_duplicate_rows_null_ids_and_invalid_utf8(spark):
    # The last text is synthetic and deliberately invalid UTF-8.
    docs_df = spark.sql(
        "select * from values (1, 'the'), (1, 'the'), (null, string(x'61ff')) as t(doc_id, text)"
    )
    encoder = compile_encoder(docs_df, tokenizer_path(BYTE_BPE))
    decoded_df = decode_documents(
        encode_documents(docs_df, encoder), encoder.vocabulary
    )
    assert collect_sorted_tuples(decoded_df.drop("ids")) == [
        (None, "a\ufffd"),
        (1, "the"),
        (1, "the"),
    ]


def test_decoding_skips_invalid_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, [320, None, -1, 10**6, 49407])], "doc_id bigint, ids array<int>"
    )
    decoded_df = decode_documents(encoded_df, Vocabulary(tokenizer_path(WORD_BPE)))
    assert values(decoded_df, "text", "doc_id") == ["", "a</w> <|endoftext|>"]


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="reach across words"):
        Vocabulary(str(tmp_path / "prefixed.json"))


def make_transducer(directory: Path, entries: dict) -> Transducer:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Transducer(str(directory / "lexicon"))


WORD_STRATEGY = st.text("abé\x00", max_size=4)


@settings(deadline=None)
@given(
    entries=st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), max_size=3)),
    others=st.lists(WORD_STRATEGY),
)
def test_transducer_lookup_matches_dict_lookup(tmp_path_factory, entries, others):
    words = [*others, *entries]
    found, ids = make_transducer(tmp_path_factory.mktemp("lexicon"), entries).look_up(
        pa.array(words, pa.string())
    )
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_suffix_states(tmp_path):
    suffixes = {"alked": [7], "alking": [8, 9]}
    entries = {
        prefix + suffix: [ord(prefix), *ids]
        for prefix in "btw"
        for suffix, ids in suffixes.items()
    }
    # States: initial, one each before a, l and k, the branch, one each before d, n and g, end-of-word, and final.
    assert make_transducer(tmp_path, entries).state_count == 10
