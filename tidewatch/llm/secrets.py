"""Find secrets in texts: assignments, access keys, long hex runs, and key
material that is confirmed by decoding it.

Patterns alone report many strings that only look like a key.  Tokens with a
signed header and private keys are therefore decoded first and reported only if
their structure holds: the header of a signed token must be a JSON object that
names an algorithm, and a key must parse as nested, length-prefixed fields that
fill the decoded bytes exactly.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import ship_package
from tidewatch.sources.tables import read_table

#: Kinds found by pattern, then kinds confirmed by decoding; spans that start at
#: the same place are listed in this order.
PATTERN_KINDS = ["assign", "access", "hex"]
DECODED_KINDS = ["signed_token", "private_key"]
KINDS = PATTERN_KINDS + DECODED_KINDS

SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run ends where its characters end, so shorter runs cannot hide a longer one.
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: A whole run of token characters and, not consumed, the one or two parts that follow its dot.
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=(\.[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]*)?))")
#: How signed headers begin: base64 of an opening brace and quote.
HEADER_START = "eyJ"
ARMOUR = re.compile(r"-----(BEGIN|END) (?:[A-Z0-9]+ )*PRIVATE KEY-----")
CIPHER = re.compile(r"^DEK-Info: *[A-Z0-9-]+,([0-9A-F]+)", re.M)
BASE64_RUN = re.compile(r"(?<![A-Za-z0-9+/])M[A-Za-z0-9+/]{47,}={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{70,}")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
OPENSSH_MAGIC = b"openssh-key-v1\0"


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` in a text, by start, then kind; offsets count code points.

    The time taken grows with the length of the text, whatever it holds.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    found += [("signed_token", a, b) for a, b in _tokens(text) if has_signed_header(text[a:b])]
    keys = list(_armoured_keys(text))
    inside = lambda m: any(a <= m.start() < b for _, a, b in keys)
    for pattern, decode in ((BASE64_RUN, _from_base64), (HEX_KEY, _from_hex)):
        keys += [("private_key", *m.span()) for m in pattern.finditer(text)
                 if not inside(m) and is_private_key(decode(m[0]))]
    return sorted(found + keys, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def has_signed_header(token: str) -> bool:
    """Whether the first part of a dotted token is a JSON object with an algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(_padded(token.split(".")[0])))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in a DER or OpenSSH encoding."""
    if data.startswith(OPENSSH_MAGIC):
        return _openssh_fields_fit(data[len(OPENSSH_MAGIC):])
    outer = _der_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    fields = _der_fields(outer[0][1])
    if not fields or fields[0][0] != INTEGER:
        return False
    tags = [tag for tag, _ in fields]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    dsa = len(tags) == 6 and set(tags) == {INTEGER}
    wrapped = tags[1:3] == [SEQUENCE, OCTETS] and bool(_der_fields(fields[1][1]))
    curve = tags[1:2] == [OCTETS] and fields[0][1] == b"\x01"
    return rsa or dsa or wrapped or curve


def is_encrypted_key(data: bytes, headers: str) -> bool:
    """Whether bytes are an encrypted private key: a DER pair of cipher settings and ciphertext, or
    bare ciphertext in whole cipher blocks whose start vector is named in ``headers``."""
    cipher = CIPHER.search(headers)
    if cipher:
        block = len(cipher[1]) // 2
        return block in (8, 16) and len(data) >= 2 * block and len(data) % block == 0
    outer = _der_fields(data)
    fields = _der_fields(outer[0][1]) if outer and len(outer) == 1 and outer[0][0] == SEQUENCE else None
    return bool(fields) and [tag for tag, _ in fields] == [SEQUENCE, OCTETS] and bool(_der_fields(fields[0][1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, every secret in the whole text.

    A null or empty text has no spans.  Repeated rows and null ids are scanned
    and returned like any other row; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    scan = F.pandas_udf(_scan_series, SPANS)
    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("spans"))


def secret_spans_query(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per pattern kind, a digest of the pattern
    spans for comparing scans, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(PATTERN_KINDS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _scan_series(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end")
    return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts], dtype=object)


def _tokens(text: str):
    """Spans of dotted tokens from the first place in a run where a signed header may begin."""
    end = 0
    for m in DOTTED.finditer(text) if HEADER_START in text else ():
        start = text.find(HEADER_START, m.start(), m.end() - 1) if m.start() >= end else -1
        if start >= 0:
            end = m.end(1)
            yield start, end


def _armoured_keys(text: str):
    begin = None
    for m in ARMOUR.finditer(text):
        if m[1] == "BEGIN":
            begin = m
        elif begin:
            # In JSON and source strings, line ends and slashes are written with a backslash.
            body = re.sub(r"\\+/", "/", re.sub(r"\\+[rn]", "\n", text[begin.end():m.start()]))
            # Encrypted keys may carry header lines ("Name: value") before a blank line.
            *headers, data = re.split(r"\n\s*\n", body.strip(), maxsplit=1) if ":" in body else [body]
            data = _from_base64("".join(data.split()))
            if is_private_key(data) or is_encrypted_key(data, "".join(headers)):
                yield "private_key", begin.start(), m.end()
            begin = None


def _padded(chars: str) -> str:
    chars = chars.rstrip("=")
    return chars + "=" * (-len(chars) % 4)


def _from_base64(chars: str) -> bytes:
    try:
        return base64.b64decode(_padded(chars), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _from_hex(chars: str) -> bytes:
    return bytes.fromhex(chars[: len(chars) // 2 * 2])


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill ``data`` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def _openssh_fields_fit(data: bytes) -> bool:
    """Cipher, key derivation, its options, a key count, then as many public keys and one private block."""
    def take(at: int) -> int:
        if at < 0 or at + 4 > len(data):
            return -1
        end = at + 4 + int.from_bytes(data[at:at + 4], "big")
        return end if end <= len(data) else -1

    at = take(take(take(0)))
    if at < 0 or at + 4 > len(data):
        return False
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    if not 1 <= keys <= 16:
        return False
    for _ in range(keys + 1):
        at = take(at)
    return at == len(data)
