import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopflow.llm import tokens
from shopflow.llm.tokens import (Encoder, default_tokenizer, encoder, read_index, read_tokens,
                                 token_files, write_tokens)

PIECES = ["Hello", "world", "it's", "x'", "l'été", "é", "́", "...", "!?", "a,b,", "12",
          "½.", "<|endoftext|>", "<|", " ", "\u0085", "\x1c", "ẞ", "İ", "日本", " ", "\n", "\t"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_on_whole_texts(name):
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    plain, own = Tokenizer.from_file(path), encoder(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12),
           st.sampled_from(["", " "]))
    def check(pieces, between):
        text = between.join(pieces)
        ids = np.frombuffer(own.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
    check()


@pytest.mark.parametrize("text", ["İ.", "KADİ, adİ.", "\u095b,", "आवा\u095b, x", "\u0958?!", "é.",
                                  "e\u0301.", "\ufb2a)"])
def test_letters_that_normalise_to_a_mark_before_punctuation(text):
    plain, own = Tokenizer.from_file(default_tokenizer()), encoder(default_tokenizer())
    ids = np.frombuffer(own.encode(text.encode()), "<u4").tolist()
    assert ids == plain.encode(text, add_special_tokens=False).ids


def made_up_words(first, last):
    """Different words of six letters."""
    return ["".join(chr(97 + n // 26 ** k % 26) for k in range(6)) for n in range(first, last)]


def test_many_known_words_do_not_slow_down_new_texts():
    own = Encoder(default_tokenizer())
    for first in range(0, 320_000, 80_000):
        own.count([" ".join(made_up_words(first, first + 80_000)).encode()])
    texts = [f"{word} again".encode() for word in made_up_words(400_000, 403_000)]
    start = time.process_time()
    own.count(texts)
    assert time.process_time() - start < 4


def test_known_words_stay_few_enough_to_compare_with():
    own = Encoder(default_tokenizer())
    for first in range(0, 560_000, 80_000):
        own.count([" ".join(made_up_words(first, first + 80_000)).encode()])
    assert len(own.words) < 500_000


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 20)
    own = Encoder(default_tokenizer())
    for first in (0, 10, 30, 5, 60, 0):
        text = " ".join(made_up_words(first, first + 25)) + ", Stays."
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == own.ids(text)


def test_round_trip_and_single_document(spark, tmp_path):
    rows = [(5, "Some words, more words."), (2, None), (9, ""), (7, "long text " * 60_000),
            (-3, "x"), (5, "same id")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    path = f"{tmp_path}/tokens"
    write_tokens(docs, path, default_tokenizer(), end_id=1)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-3, 2, 5, 5, 7, 9]
    at, texts = 0, {(i, len(t or "")): t or "" for i, t in rows}
    found = []
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids[-1] == 1
        at += len(ids)
        found.append((r.doc_id, ids[:-1]))
    assert sorted(found) == sorted(
        (i, tokenizer.encode(t, add_special_tokens=False).ids) for (i, _), t in texts.items())
    one = read_tokens(spark, path, read_index(spark, path).where("doc_id = 7")).collect()
    assert len(one) == 1 and len(one[0].ids) == 4 * (2 * 60_000 + 1)


def test_job_and_empty_table(spark, tmp_path, data_dir):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files(spark, str(tmp_path)).count() == 0
    folder = os.path.join(data_dir, "sf0.001")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = 0
    for r in sorted(token_files(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc)
        start += len(ids)
