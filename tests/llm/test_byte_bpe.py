import os
import random
import struct
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import sf_dir
from tidewatch.llm import byte_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pairs():
    with open(FILE, encoding="utf-8") as f:
        pairs = byte_bpe.BytePairs(f.read())
    pairs.prepare()
    return pairs


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def ids(encoded):
    return [np.frombuffer(e, "<u4").tolist() for e in encoded]


def made_up_texts(pairs, n=6000):
    """Letters that merge often, pieces of tokens, several scripts, white space and special tokens."""
    rng = random.Random(7)
    alphabets = ["aab", "the in re on at er ", " \n\t\x85\xa0  x", "0123 a's't", "éàüß ж日本語", "a!?-_. ", "ՠࢠ\U0001f600 a", "\x00\x7f"]
    pieces = [b.decode("utf-8", "ignore") for b in pairs.bytes_of]
    for i in range(n):
        if i % 2:
            text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(1, 40)))
        else:
            text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 7)))
        yield text + "<|endoftext|> " + text if i % 40 == 0 else text


def test_ids_and_texts_are_those_of_the_tokenizer(pairs, tokenizer):
    texts = list(made_up_texts(pairs))
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids(pairs.encode(texts)) == want
    assert [pairs.decode(i) for i in want] == texts
    rng = random.Random(2)
    for _ in range(2000):  # made-up ids, whose bytes may be no UTF-8
        some = [rng.randrange(pairs.size) for _ in range(6)]
        assert pairs.decode(some) == tokenizer.decode(some, skip_special_tokens=False)


def test_very_long_words_and_texts(pairs, tokenizer, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abceinrt") for _ in range(20_000)), "a" * 20_001, "word  and\n\n more " * 3000, " " * 9000 + "x"]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids(pairs.encode(texts)) == want
    monkeypatch.setattr(byte_bpe, "MOST", 1000)
    monkeypatch.setattr(byte_bpe, "by_length", lambda texts: ([t] for t in texts))
    assert ids(pairs.encode(texts)) == want


def test_neighbours_stay_apart_exactly_if_merging_keeps_them(pairs):
    rng = np.random.default_rng(5)
    tokens = np.array(list(pairs.proposed.values()))
    a, b = rng.choice(tokens, 5000), rng.choice(tokens, 5000)
    want = [pairs.merged(pairs.bytes_of[x] + pairs.bytes_of[y]) == [x, y] for x, y in zip(a.tolist(), b.tolist())]
    assert pairs._stay_apart(a, b).tolist() == want
    assert 0 < sum(want) < 5000


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            byte_bpe.BytePairs(f.read())


def test_all_documents_make_the_round_trip(spark, tokenizer):
    base = sf_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    want = set()
    for doc_id, text in texts.items():
        encoded = tokenizer.encode(text, add_special_tokens=False).ids
        want.add((doc_id, len(encoded), sha256(struct.pack(f"<{len(encoded)}I", *encoded)).hexdigest(), sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in byte_bpe.round_trip_query(spark, base).collect()]
    assert set(got) == want and len(got) == len(texts)


def test_odd_rows(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "same same"), (3, "same same"), (None, "no id"), (4, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    found = byte_bpe.encoded_documents(docs, FILE)
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert byte_bpe.encoded_documents(docs.limit(0), FILE).collect() == []
