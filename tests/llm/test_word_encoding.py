"""Words encoded in bulk against the tokenizers library, and the bounded memo, on texts made up for the test."""

from __future__ import annotations

import os
import pickle
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fledge.llm import byte_bpe, token_files
from fledge.llm.words import KnownWords


def test_texts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rng = random.Random(6)
    letters = ["a", "B", "the", "'s", "'", "don't", "I'LL", ".", ",", "1", "23", "É", "ß", "×", "µ", "İ", "Σ", "é", "漢", " ", " ", "\n",
               "\t", "\xa0", "<|endoftext|>", "</w>", "…", "\0", "ﬁ", "²"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["", "x" * 3000, "' s 't"]
    assert token_files.WordEncoder(definition).joins_pieces
    for text, packed in zip(texts, token_files.encode_texts(definition, texts), strict=True):
        want = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(packed, "<u4").tolist() == want, text


def test_a_full_memo_keeps_the_words_at_hand():
    asked = []

    def encode(words):
        asked.extend(words)
        return [word.encode() for word in words]

    known = KnownWords(encode, 5_000)
    for i in range(0, 300, 10):
        words = {"often", *(f"word {j}" for j in range(i, i + 10))}
        known.learn(words)
        assert all(known[word] == word.encode() for word in words) and len(known) < 60
    assert asked.count("often") == 1 and len(asked) == 301


def test_words_are_encoded_once_whatever_white_space_parts_them(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    asked = []
    encode = token_files.WordEncoder.__call__
    monkeypatch.setattr(token_files.WordEncoder, "__call__", lambda self, words: asked.extend(list(map(str, words))) or encode(self, words))
    texts = ["one\ntwo three", "two\tone\r\nthree", "three\none"]
    assert len(set(token_files.encode_texts(definition, texts))) == 3
    assert sorted(asked) == ["one", "three", "two"]


def test_a_codec_keeps_nothing_of_what_it_has_encoded():
    codec = byte_bpe.Codec(byte_bpe.read_rank_file(None))
    size = len(pickle.dumps(vars(codec) | {"find_pieces": None}))
    rng = random.Random(3)
    codec.encode([" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(5000))])
    assert len(pickle.dumps(vars(codec) | {"find_pieces": None})) == size


def test_pieces_of_every_length_equal_the_library():
    codec = byte_bpe.Codec(byte_bpe.read_rank_file(None))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("aenst漢é-", k=rng.randint(1, 90))) for _ in range(20)) for _ in range(200)]
    texts += [" a", "a ", "a  b", " ", "", "\x1c b", "a\u2003 b", "a\n b\n", "a \n"]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in codec.encode(texts)] == list(map(library.encode_ordinary, texts))
    assert codec.encode([]) == [] and codec.encode([""]) == [b""]
