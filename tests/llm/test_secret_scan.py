"""Secrets in made-up texts, readable or behind layers of encoding. All credentials here are invented."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest

from barkeep.llm import secret_scan

SECRET = "password = 'hunter22x'"
b64 = lambda data: base64.b64encode(data).decode()


def wrapped(text):
    return [(s["kind"], s["start"], s["end"], s["layers"]) for s in secret_scan.secrets_in(text) if s["layers"]]


@pytest.mark.parametrize("encode, layers", [
    (lambda s: quote(s), "escapes"),
    (lambda s: "".join(f"%25{ord(c):02x}" for c in s), "escapes"),
    (lambda s: "".join(f"\\u{ord(c):04x}" for c in s), "escapes"),
    (lambda s: b64(s.encode()), "base64"),
    (lambda s: b64(s.encode()).replace("+", "-").replace("/", "_"), "base64"),
    (lambda s: b64(b64(s.encode()).encode()), "base64>base64"),
    (lambda s: quote(b64(gzip.compress(s.encode())), safe=""), "base64>gzip"),
    (lambda s: b64(zlib.compress(s.encode())), "base64>zlib"),
    (lambda s: b64(bz2.compress(s.encode())), "base64>bzip2"),
    (lambda s: b64(lzma.compress(b64(s.encode()).encode() * 40)), "base64>xz>base64"),
])
def test_wrapped_secrets_are_found_in_place(encode, layers):
    code = encode(SECRET)
    for before, after in [("", ""), ("é — see: ", " and so on"), ("x" * 19 + " ", "\n" + "y" * 30)]:
        found = wrapped(before + code + after)
        assert len(found) >= 1
        for kind, start, end, how in found:
            assert kind == "assign" and how.removeprefix("escapes>") == layers
            assert len(before) <= start < end <= len(before + code) + 2


def test_places_are_exact():
    text = "ß " + "".join(f"%{ord(c):02X}" for c in "my token=abcdef ok")
    assert wrapped(text) == [("assign", 2 + 9, 2 + 45, "escapes")]
    code = b64(b"!!!token=abcdef!!!")
    assert wrapped("see " + code) == [("assign", 8, 24, "base64")]


def test_lines_of_base64_and_repeated_ones():
    code = base64.encodebytes(gzip.compress((SECRET + " ").encode() * 9 + bytes(range(128, 256)))).decode()
    found = wrapped(f"first\n{code}\nsecond\n{code}")
    assert [how for *_, how in found] == ["base64>gzip"] * 2
    assert [start for _, start, _, _ in found] == [6, 6 + len(code) + 8]


def test_endless_content_ends():
    bomb = b64(gzip.compress(b64(gzip.compress(bytes(50 << 20))).encode() * 3))
    assert wrapped(bomb) == []
    assert wrapped("%25" * 50_000 + "x^" * 50_000) == []


def test_report(spark):
    """Odd rows, repeated rows and clashing column names; the digest is compared with a plain search."""
    texts = [None, "", "a" * 24, "A" * 24, "aſsecret:abcdef PASSWD\":  'a1b2c3d4e5", "token=abc token=abcdefg", "AKIA" + "Z9" * 8 + "b",
             "AKIAAKIA1", "é" * 3 + "api_key=" + "0123456789abcdef" * 2, "K" * 100_000 + " " + SECRET, SECRET, SECRET, b64(SECRET.encode())]
    docs = spark.createDataFrame([(i % 12, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    patterns = [("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
                ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    want = []
    for i, text in enumerate(texts):
        found = [(m.start(), k, name, m.end()) for k, (name, p, least) in enumerate(patterns)
                 for m in re.finditer(p, text or "") if len(m[1]) >= least]
        plain = ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))
        counts = [sum(f[2] == name for f in found) for name, _, _ in patterns]
        want.append((i % 12, *counts, hashlib.sha256(plain.encode()).hexdigest()))
    report = secret_scan.secret_report(docs).collect()
    assert sorted(tuple(r)[:5] for r in report) == sorted(want)
    assert [r.spans for r in report if r.doc_id == 0 and r.spans] == ["assign:0:28"]
    assert secret_scan.with_secrets(docs).columns == docs.columns
    assert secret_scan.secret_report(docs.limit(0)).count() == 0
