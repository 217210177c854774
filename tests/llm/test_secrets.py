"""The credentials in these texts are made up for the tests."""

import base64
import hashlib
import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidewatch.llm import secrets


def der(tag: int, content: bytes) -> bytes:
    n = len(content)
    length = bytes([n]) if n < 128 else bytes([0x82]) + n.to_bytes(2, "big")
    return bytes([tag]) + length + content


RSA_KEY = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
WRAPPED_KEY = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86\x48")) + der(4, b"k" * 60))


def kinds(text):
    return [k for k, _, _ in secrets.find_spans(text)]


def test_patterns_follow_their_rules():
    assert secrets.find_spans('x API_key: "abcdef" y') == [("assign", 2, 18)]
    assert kinds("token = abcde") == []
    assert kinds("AKIA" + "A1" * 8) == ["access"] and kinds("AKIA" + "A" * 15) == []
    assert kinds("f" * 24) == ["hex"] and kinds("f" * 23) == []
    # The failing match uses up its characters, so the inner assignment is not seen.
    assert kinds("token=key secret=abcdef") == ["assign"]
    assert kinds(None) == kinds("") == []


def test_offsets_count_code_points():
    assert secrets.find_spans("é😀 " + "0" * 30) == [("hex", 3, 33)]


def test_signed_tokens_need_a_header_with_an_algorithm():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    assert kinds(f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 1})}.c2ln") == ["signed_token"]
    assert kinds(f"{part({'typ': 'note here'})}.{part({'sub': 1})}.c2ln") == []
    assert kinds("eyJhbGciOi.abc.def") == []


@pytest.mark.parametrize("key", [RSA_KEY, WRAPPED_KEY])
def test_keys_must_parse(key):
    text = base64.encodebytes(key).decode()
    armoured = f"a\n-----BEGIN PRIVATE KEY-----\n{text}-----END PRIVATE KEY-----\n"
    assert kinds(armoured) == ["private_key"]
    assert "private_key" in kinds("blob " + base64.b64encode(key).decode())
    assert "private_key" in kinds("blob " + key.hex())
    assert "private_key" not in kinds("blob " + base64.b64encode(key[:-1]).decode())
    assert kinds(armoured.replace(text, "not a key at all\n")) == []


def test_tokens_are_found_as_by_a_plain_search():
    """Random runs of token parts; a plain search tries every place of the text."""
    plain = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]*)?")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["eyJ", "eyJ", ".", ".", "a", "-", " ", "é"]) for _ in range(rng.randrange(14)))
        assert list(secrets._tokens(text)) == [m.span() for m in plain.finditer(text)]


def test_time_grows_with_length():
    start = time.process_time()
    for part in ("eyJ", "eyJ.", "AKIA", "30", "M", "token ", "-----BEGIN PRIVATE KEY-----"):
        secrets.find_spans(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_encrypted_keys_are_decoded_too(end):
    settings = der(0x30, der(6, b"\x2a\x86\x48") + der(4, b"salt"))
    wrapped = base64.encodebytes(der(0x30, settings + der(4, b"c" * 64))).decode()
    block = lambda kind, body: f"-----BEGIN {kind} KEY-----\n{body}-----END {kind} KEY-----\n".replace("\n", end)
    assert kinds(block("ENCRYPTED PRIVATE", wrapped)) == ["private_key"]
    assert kinds(block("ENCRYPTED PRIVATE", "words instead of a key\n")) == []
    named = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0F" * 16 + "\n\n"
    for size, found in ((96, ["private_key"]), (95, []), (0, [])):
        assert kinds(block("RSA PRIVATE", named + base64.encodebytes(b"c" * size).decode())) == found


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_keys_inside_json_strings(end):
    body = base64.encodebytes(RSA_KEY).decode()
    armoured = f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----\n".replace("\n", end)
    text = json.dumps({"type": "service_account", "private_key": armoured})
    assert [text[a:b][:10] + text[a:b][-8:] for k, a, b in secrets.find_spans(text) if k == "private_key"] == ["-----BEGINKEY-----"]
    assert "private_key" in kinds(json.dumps(text).replace("/", "\\/"))


def test_openssh_fields_must_fit():
    field = lambda b: len(b).to_bytes(4, "big") + b
    key = secrets.OPENSSH_MAGIC + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 50) + field(b"q" * 90)
    assert secrets.is_private_key(key) and not secrets.is_private_key(key + b"x")


def test_digest_matches_a_plain_scan(spark):
    base = sf_dir("sf0.01")
    rules = [("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    want = {}
    for r in spark.read.parquet(f"{base}/documents.parquet").collect():
        spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, r["text"] or "") if ok(m)]
        want[r["doc_id"]] = hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()
    got = {r["doc_id"]: r["base_sha256"] for r in secrets.secret_spans_query(spark, base).collect()}
    assert got == want and len(set(want.values())) > 1


def test_odd_rows(spark):
    rows = [(None, "secret=abcdef", "x"), (1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "a" * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r["doc_id"], len(r["spans"])) for r in secrets.scan_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 1), (1, 0), (1, 0), (2, 0), (3, 1)], key=str)
    assert secrets.scan_secrets(docs.filter(F.lit(False))).count() == 0
