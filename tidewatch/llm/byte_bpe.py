"""Byte-pair encoding and decoding of whole texts, by speculation and verification.

A word's longest matching tokens, taken greedily from the left, are usually its
encoding.  They are exactly that if no merge ever crosses the border between two
neighbours, and this can be tested for each adjacent pair on its own.  So every
distinct word gets a greedy proposal, one vectorised test covers all adjacent
pairs of all proposals, and only words with a failing pair are merged step by step.

The tokenizer file holds a byte-level vocabulary with its ordered merges.  Special
tokens that occur in a text are encoded as such.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import MOST, by_length
from tidewatch.llm.token_files import tokenizer_path
from tidewatch.session import ship_package
from tidewatch.sources.tables import read_table

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these blocks may be letters or digits for one Unicode version and not for another.
UNSURE = re.compile(r"[^\u0000-\u0557\u2000-\u206F\u20A0-\u20BF\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]")
#: No word goes on over white space that follows something else, so a long text can be cut there.
CUT = re.compile(r"(?<=\S)\s")
NEVER = int(np.iinfo(np.int64).max)
#: Bytes beyond which a word is merged with a queue.
LONG_WORD = 100
#: Words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 250_000


class BytePairs:
    """A byte-level vocabulary with its merges, from the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        splitter = spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and spec["normalizer"] is None and splitter.get("type") == "ByteLevel"
                 and splitter["use_regex"] and not splitter["add_prefix_space"]
                 and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                                    "end_of_word_suffix", "byte_fallback", "ignore_merges"))
                 and not any(t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added))
        if not plain:
            raise ValueError("the tokenizer is not a plain byte-level BPE vocabulary")
        self._json, self._splitter = tokenizer_json, None
        to_byte = {char: byte for byte, char in enumerate(byte_characters())}
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        vocab, self.special = model["vocab"], {t["content"]: t["id"] for t in added}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            self.bytes_of[i] = token.encode() if token in self.special else as_bytes(token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.proposed: dict[bytes, int] = {}

    def prepare(self) -> None:
        """Read the merges, which only encoding needs."""
        model = json.loads(self._json)["model"]
        merges, vocab = model["merges"], model["vocab"]
        self.byte_ids = [vocab[c] for c in byte_characters()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, made = (np.array([vocab[t] for t in ts], np.int64) for ts in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        rank = np.arange(len(pairs), dtype=np.int64)
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self._pair_keys, self._pair_ranks = keys[order], rank[order]
        self.rank_of, self.made = dict(zip(keys.tolist(), rank.tolist())), made.tolist()
        self._left, self._right = np.full(self.size, -1, np.int64), np.full(self.size, -1, np.int64)
        self._born = np.full(self.size, -1, np.int64)
        self._left[made], self._right[made], self._born[made] = left, right, rank
        # A token can be proposed if merging its own bytes ends at it: both halves do, and meet unbroken.
        whole = self._stay_apart(left, right, from_halves=True)
        once = np.bincount(made, minlength=self.size)[made] == 1
        sound = np.zeros(self.size, bool)
        sound[self.byte_ids] = True
        for a, b, m, ok in zip(left.tolist(), right.tolist(), made.tolist(), (whole & once).tolist()):
            sound[m] = ok and sound[a] and sound[b]
        self.proposed = {self.bytes_of[i]: i for i in np.flatnonzero(sound).tolist()}
        self._longest = max(map(len, self.proposed))

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, from_halves: bool = False) -> np.ndarray:
        """Whether no merge crosses the border of each pair of tokens while both are built up from bytes.

        Going back in time, the younger of the two pieces at the border is taken
        apart again.  Two pieces merge if their merge comes before either is used up
        by its own side; among equal merges the leftmost goes first.  With
        ``from_halves``, the merge of ``a`` and ``b`` themselves does not count.
        """
        apart = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_used, y_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        if from_halves:
            x_used = y_used = self._pair_rank(a, b)
        first = from_halves
        while len(at):
            merge = self._pair_rank(x, y)
            meets = (merge < x_used) & (merge <= y_used) & (merge != NEVER) & (not first)
            first = False
            apart[at[meets]] = False
            x_born, y_born = self._born[x], self._born[y]
            go = ~meets & (np.maximum(x_born, y_born) >= 0)
            at, x, y, x_born, y_born, x_used, y_used = (v[go] for v in (at, x, y, x_born, y_born, x_used, y_used))
            undo = x_born > y_born
            x, x_used = np.where(undo, self._right[x], x), np.where(undo, x_born, x_used)
            y, y_used = np.where(undo, y, self._left[y]), np.where(undo, y_used, y_born)
        return apart

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == key, self._pair_ranks[at], NEVER)

    # ---------------------------------------------------------------- encoding

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text, its ids as little-endian 32-bit integers; null and empty texts have none."""
        if not self.proposed:
            self.prepare()
        out = []
        for part in by_length(texts):
            if len(part) == 1:  # possibly a very long text
                out.append(b"".join(self._encode_part([piece])[0] for piece in _pieces(part[0] or "")))
            else:
                out += self._encode_part(part)
        return out

    def _encode_part(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [self._words(text or "") for text in texts]
        fresh = [w for w in set().union(*split) if w not in self.known]
        self.known.update(zip(fresh, self.encode_words([w.encode() for w in fresh])))
        self.known.update((s, np.array([i], "<u4").tobytes()) for s, i in self.special.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[str]:
        words, start = [], 0
        for special in self._specials.finditer(text):
            words += self._split(text[start:special.start()])
            words.append(special.group())
            start = special.end()
        return words + self._split(text[start:] if start else text)

    def _split(self, text: str) -> list[str]:
        if not UNSURE.search(text):
            return WORDS.findall(text)
        if self._splitter is None:
            from tokenizers import Tokenizer

            self._splitter = Tokenizer.from_str(self._json).pre_tokenizer
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of single words: greedy proposals, exact merges where two neighbours would not stay apart."""
        proposals = [self._greedy(w) for w in words]
        ends = np.cumsum([len(p) for p in proposals], dtype=np.int64)
        ids = np.fromiter((i for p in proposals for i in p), np.int64, int(ends[-1]) if len(ends) else 0)
        inside = np.ones(max(len(ids) - 1, 0), bool)
        inside[ends[:-1][ends[:-1] < len(ids)] - 1] = False
        pair = np.flatnonzero(inside)
        crossed = pair[~self._stay_apart(ids[pair], ids[pair + 1])]
        for w in np.unique(np.searchsorted(ends, crossed, side="right")).tolist():
            proposals[w] = self.merged(words[w])
        return [np.array(p, "<u4").tobytes() for p in proposals]

    def _greedy(self, word: bytes) -> list[int]:
        whole = self.proposed.get(word)
        if whole is not None:
            return [whole]
        out, start = [], 0
        while start < len(word):
            end = min(len(word), start + self._longest)
            while word[start:end] not in self.proposed:
                end -= 1
            out.append(self.proposed[word[start:end]])
            start = end
        return out

    def merged(self, word: bytes) -> list[int]:
        """Merge a word's bytes in the order of the merges, leftmost first."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merged_long(ids)
        rank_of, size = self.rank_of.get, self.size
        ranks = [rank_of(a * size + b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            ids[i : i + 2] = [self.made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] * size + ids[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] * size + ids[i + 1], NEVER)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                rank = self.rank_of.get(ids[i] * self.size + ids[after[i]])
                if rank is not None:
                    heapq.heappush(queue, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids) - 1):
            offer(i)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    # ---------------------------------------------------------------- decoding

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: printable ones for themselves,
    the others for the next free character from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def _pieces(text: str):
    """A text in parts of about :data:`MOST` characters that end between words."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + MOST)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


# -------------------------------------------------------------------- columns

def token_ids(text: Column, tokenizer_file: str) -> Column:
    """The ids of whole texts, as the vocabulary's own tokenizer gives them; none for null and empty texts.

    A very long text is worked on in pieces cut between words."""
    vocabulary = _broadcast(tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _pairs(vocabulary.value).encode(texts.to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    # Nondeterministic, so that Catalyst doesn't repeat the call for each use of the ids.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def token_text(ids: Column, tokenizer_file: str) -> Column:
    """The text that some ids stand for, special tokens included; null ids give an empty text."""
    vocabulary = _broadcast(tokenizer_file)

    def decode(lists: pa.Array) -> pa.Array:
        pairs = _pairs(vocabulary.value)
        return pa.array([pairs.decode(ids.tolist()) for ids in _each(lists)], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def encoded_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, one row per row of ``docs``; an empty table gives none."""
    return docs.select(F.col(id_col).alias("doc_id"), token_ids(F.col(text_col), tokenizer_file).alias("ids"))


def round_trip_query(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents and decode their ids again: per document the number of ids, and checksums of ids and text."""
    ship_package(spark)
    path = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    encoded = encoded_documents(read_table(spark, base, "documents"), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.arrow_udf(_sha256, "string")("ids").alias("ids_sha256"),
                          F.sha2(token_text(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))


def _sha256(lists: pa.Array) -> pa.Array:
    """Checksums of lists of ids as little-endian 32-bit integers."""
    return pa.array([sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in _each(lists)], pa.string())


def _each(lists: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow array as numpy arrays; null ones are empty."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _broadcast(tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return SparkSession.getActiveSession().sparkContext.broadcast(f.read())


_PAIRS: dict[int, BytePairs] = {}


def _pairs(tokenizer_json: str) -> BytePairs:
    """One vocabulary per worker process, so that the words it remembers serve later tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = BytePairs(tokenizer_json)
    return _PAIRS[key]
