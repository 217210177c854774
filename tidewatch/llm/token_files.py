"""Token ids of whole documents in Parquet files that allow selective reads.

One row per document, in ascending order of id over all files: ``ids`` is
dictionary-encoded (a vocabulary fits a dictionary page), the id, length and
offset columns are delta-encoded, and row groups and pages are small enough for
the page index to skip most of a file when a reader wants a few documents or
only the lengths.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import ranges_by_length
from tidewatch.session import scratch_path, ship_package
from tidewatch.sources.tables import read_table

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
#: Words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 500_000
#: New words that the tokenizer encodes as one list.
WORDS_AT_ONCE = 200

FILE_SCHEMA = "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>"
_ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()),
    ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


class WordEncoder:
    """Encodes texts by their distinct words, remembering each word's ids.

    A batch of texts is split and its words are numbered by Arrow; only words that
    are new go to the tokenizer, and numpy puts the ids of all texts together.  This
    gives the tokenizer's own ids for tokenizers that never join characters across
    ASCII white space (they split there and drop it); others are refused.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_str(tokenizer_json), remembered
        self._forget()
        words = ["Ab", "12", "\u00e9", ".", "'s"]
        apart = [i for w in words for i in self._ids(w)]
        if any(self._ids(gap.join(words)) != apart for gap in (" ", "\t", "\n\n ")):
            raise ValueError("the tokenizer does not split texts at white space and drop it")
        # Most tokenizers of this kind read "Word," as "word" and ",".  Then far fewer distinct words remain.
        self.simplifies = self._ids("Ab1,") == self._ids("ab") + self._ids("1") + self._ids(",")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.starts, self.lengths, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, "<i4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and the ids of all texts, one after the other; null texts have none."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        parts = [self._encode_part(texts[a:b]) for a, b in ranges_by_length(sizes)]
        lengths, ids = zip(*parts) if parts else ([np.zeros(0, np.int64)], [np.zeros(0, "<i4")])
        return np.concatenate(lengths), np.concatenate(ids)

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.remembered:
            self._forget()
        split = pc.ascii_split_whitespace(self._simplified(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        distinct = self._numbers(words.dictionary.to_pylist())
        word = distinct[words.indices.to_numpy()]
        lengths = self.lengths[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat(self.starts[word] - ends[:-1], lengths) + np.arange(ends[-1])
        borders = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.diff(ends[borders]), self.ids[place]

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case with punctuation set apart, unless that would touch special tokens."""
        if not self.simplifies:
            return texts
        lower = pc.ascii_lower(texts)
        if any(pc.any(pc.match_substring(lower, token.lower())).as_py() for token in self.added):
            return texts
        return pc.replace_substring_regex(lower, r"([a-z0-9])([.,;:!?])", r"\1 \2")

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number in the table of known words, after adding those that are new."""
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            fresh = [words[i] for i in missing.tolist()]
            numbers[missing] = np.arange(len(self.known), len(self.known) + len(fresh))
            self.known.update(zip(fresh, numbers[missing].tolist()))
            lengths, ids = self._encode_words(fresh)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        return numbers

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids.  Words go to the tokenizer in lists, as a call's result costs more than a word."""
        lists = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self.tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False)
        lengths = [np.bincount(np.array(e.word_ids, np.int64), minlength=len(part)) for e, part in zip(encoded, lists)]
        return np.concatenate(lengths), np.concatenate([np.array(e.ids, "<i4") for e in encoded])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids below ``path``.

    Null and empty texts hold only the end id.  Rows with the same id are written
    one after another, in the order of their texts' hashes; null ids come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths, ids = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(lengths), part, np.int32)), batch["doc_id"], pa.array(start + ends - lengths),
                pa.array(lengths), pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))], schema=_ARROW_SCHEMA)
            start += int(lengths.sum())

    text = F.col(text_col).cast("string")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
     .repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .options(**{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "start_in_part", "n_tokens")})
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens`` and ``ids``
    of files that :func:`write_tokens` wrote; columns that are not used are not read."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per written file: the running total over files needs no more than that.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    return tokens.withColumn("ids_crc32", F.arrow_udf(_crc32, "long")("ids")).drop("ids")


def token_files_query(spark: SparkSession, base: str, tokenizer_file: str | None = None,
                      end_id: int = 1) -> DataFrame:
    """Encode all documents into token files, read them back, and return each
    document's place, length and checksum, as an audit of the written files."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, base, "documents"), path, tokenizer_file or default_tokenizer(), end_id)
    return with_checksum(read_tokens(spark, path))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary."""
    return tokenizer_path("word_bpe_49k.json")


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that what it remembers serves later tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _crc32(ids: pa.Array) -> pa.Array:
    borders = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
    data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False).tobytes())
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())], pa.int64())
