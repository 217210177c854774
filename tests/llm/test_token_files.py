import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import sf_dir
from tidewatch.llm import batches, token_files

TOKENIZER = token_files.default_tokenizer()
WHOLE = Tokenizer.from_file(TOKENIZER)
BY_WORD = token_files.WordEncoder(WHOLE.to_str())


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_round_trip_equals_whole_text_encoding(spark):
    base = sf_dir("sf0.01")
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for r in spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect():
        ids = whole(tokenizer, r["text"])
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files_query(spark, base).collect())) == want


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n\x0b\x1c\x85\xa0ΣσςİıÁ'st<|endoftext|>")), max_size=40))
def test_word_by_word_equals_whole_text(text):
    want = WHOLE.encode(text, add_special_tokens=False).ids
    lengths, ids = BY_WORD.encode(pa.array([None, text, "", text]))
    assert lengths.tolist() == [0, len(want), 0, len(want)] and ids.tolist() == want + want


def test_punctuation_case_and_special_tokens():
    for text in ["It's. A.b,,C 1.5;X!?'S", "<|ENDOFTEXT|> Word.", "<|endoftext|>A.", "É.e\u0301,E\u0301. ΑΣ. ΑΣb", "a.'s 9:'t"]:
        assert BY_WORD.encode(pa.array([text]))[1].tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_bounded_parts_and_forgotten_words_change_nothing(monkeypatch):
    texts = pa.array([f"word{i % 7} other{i}  Été\n" * (i % 5) for i in range(300)])
    vocabulary = open(TOKENIZER, encoding="utf-8").read()
    want = token_files.WordEncoder(vocabulary).encode(texts)
    monkeypatch.setattr(token_files, "ranges_by_length", lambda sizes: batches.ranges_by_length(sizes, 90))
    got = token_files.WordEncoder(vocabulary, remembered=5).encode(texts[3:])
    assert got[0].tolist() == want[0][3:].tolist() and got[1].tolist() == want[1][want[0][:3].sum():].tolist()


def test_tokenizers_that_keep_white_space_are_refused():
    with open(token_files.tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            token_files.WordEncoder(f.read())


def test_odd_rows_and_file_layout(spark, scratch):
    rows = [(5, "b b", 0), (2, None, 0), (2, "a", 0), (None, "", 0), (9, "word " * 100_000, 0), (5, "b b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    token_files.write_tokens(docs, f"{scratch}/t", TOKENIZER, end_id=1)
    got = token_files.read_tokens(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 2, 2, 5, 5, 9]
    assert [r["start"] for r in got] == np.cumsum([0] + [len(r["ids"]) for r in got])[:-1].tolist()
    assert all(r["ids"][-1] == 1 and r["n_tokens"] == len(r["ids"]) for r in got)
    files = [pq.ParquetFile(f"{scratch}/t/{f}") for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet")]
    columns = [f.metadata.row_group(0).column(i) for f in files if f.metadata.num_rows for i in range(5)]
    ids = [c for c in columns if c.path_in_schema.startswith("ids")]
    assert all(c.has_offset_index and c.has_column_index for c in columns)
    assert any("RLE_DICTIONARY" in c.encodings for c in ids)
    assert all("DELTA_BINARY_PACKED" in c.encodings for c in columns if c.path_in_schema == "n_tokens")


def test_empty_table(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", TOKENIZER, 1)
    assert token_files.read_tokens(spark, f"{scratch}/t").count() == 0
