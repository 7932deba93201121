"""Secrets in texts, also behind layers of encoding.

Each text is the first layer of a worklist. A layer is scanned for secrets and
unwrapped: URL and Unicode escapes are resolved in place, runs of base64 are
decoded, and compressed data is unpacked. What comes out are new layers, which
go through the same steps until none is left. Every character of a layer knows
the part of the original text that it came from, so that a secret is reported
where a reader finds it, however deeply it was wrapped. Content that was seen
before at the same place is skipped, which ends cycles such as an archive that
contains itself.

Layers hold bytes as the characters with the same numbers. All patterns are
ASCII, so this loses no match.
"""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.llm.tables import read_table

#: Per kind: what it looks like, the group whose length counts, and the least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: The shortest secret is an assignment of six characters, such as "token=abcdef".
SHORTEST = 12

#: %41, also as %2541 or %252541, and A or \x41 behind any number of backslashes.
ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|\\+u([0-9A-Fa-f]{4})|\\+x([0-9A-Fa-f]{2})")

#: base64 in either alphabet, in one line or several.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*(?:\r?\n[A-Za-z0-9+/_-]+)?")

#: First characters of packed data and what unpacks it.
PACKERS = {
    "zlib": (rb"x[\x01\x5E\x9C\xDA]", zlib.decompressobj),
    "gzip": (rb"\x1F\x8B\x08", lambda: zlib.decompressobj(wbits=31)),
    "bzip2": (rb"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (rb"\xFD7zXZ\x00", lzma.LZMADecompressor),
}
PACKED = re.compile(b"|".join(b"(?P<%s>%s)" % (name.encode(), start) for name, (start, _) in PACKERS.items()))
WORTH_A_LOOK = re.compile(rb"[\x20-\x7E]{%d}|%s" % (SHORTEST, b"|".join(start for start, _ in PACKERS.values())))

#: A text with none of these has no second layer.
WRAPPED = [re.compile(p) for p in (r"%[0-9A-Fa-f]{2}", r"\\[ux]", r"[A-Za-z0-9+/_-]{16}", PACKED.pattern.decode())]

#: Unpacked bytes per text, so that a small archive of endless zeros cannot fill the memory.
MOST = 16 << 20

SECRETS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("layers", "string"))
_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layers", pa.string())]))


@dataclass
class Layer:
    """A text, with the place in the original (``first`` to before ``last``) of each of its characters."""

    text: str
    first: np.ndarray
    last: np.ndarray
    wrapped: tuple[str, ...] = ()

    def part(self, text: str, first: np.ndarray, last: np.ndarray, how: str) -> Layer:
        """A layer whose characters came from this one's characters ``first`` to before ``last``."""
        return Layer(text, self.first[first], self.last[last - 1], (*self.wrapped, how))


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each secret that is readable in ``text``."""
    for kind, (pattern, group, least) in KINDS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its escapes resolved, each one to a single character."""
    spans = np.array([m.span() for m in ESCAPE.finditer(layer.text)]).reshape(-1, 2)
    if not len(spans):
        return
    depth = np.zeros(len(layer.text) + 1, dtype=np.int8)
    depth[spans[:, 0] + 1] += 1
    depth[spans[:, 1]] -= 1
    first = np.flatnonzero(np.cumsum(depth[:-1], dtype=np.int8) == 0)
    last = first + 1
    last[np.searchsorted(first, spans[:, 0])] = spans[:, 1]
    yield layer.part(ESCAPE.sub(lambda m: chr(int(m[m.lastindex], 16)), layer.text), first, last, "escapes")


def decoded(layer: Layer) -> Iterator[Layer]:
    """What the layer's runs of base64 hold, read from each of the four places where a group can start."""
    for run in BASE64.finditer(layer.text):
        letters = np.frombuffer(run[0].encode("latin-1"), dtype=np.uint8)
        at = np.flatnonzero(letters > 13)  # the rest are line ends
        code = letters[at].tobytes().translate(bytes.maketrans(b"-_", b"+/"))
        for shift in range(4):
            data = b64decode(code[shift:] + b"A" * (-(len(code) - shift) % 4))[: (len(code) - shift) * 3 // 4]
            if WORTH_A_LOOK.search(data):
                i = np.arange(len(data))
                first = shift + i // 3 * 4 + i % 3
                yield layer.part(data.decode("latin-1"), run.start() + at[first], run.start() + at[first + 1] + 1, "base64")


def unpacked(layer: Layer, most: int) -> Iterator[Layer]:
    """What the layer's compressed data holds, up to ``most`` bytes; each byte stands for the whole data."""
    data = layer.text.encode("latin-1", "replace")
    end = 0
    for start in PACKED.finditer(data):
        if start.start() < end:  # inside data that was unpacked
            continue
        unpacker, parts, at = PACKERS[start.lastgroup][1](), [], start.start()
        try:
            while at < len(data) and most > 0 and not unpacker.eof:
                parts.append(unpacker.decompress(data[at:at + 4096], most))
                most -= len(parts[-1])
                at += 4096
        except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
            pass  # damaged, cut off or not packed at all: what came before the damage counts
        text = b"".join(parts).decode("latin-1")
        if text:
            end = max(min(at, len(data)) - len(unpacker.unused_data), start.end())
            everywhere = [np.broadcast_to(place, len(text)) for place in (layer.first[start.start()], layer.last[end - 1])]
            yield Layer(text, *everywhere, (*layer.wrapped, start.lastgroup))


@dataclass
class Worklist:
    """The layers of one text that are still to be scanned."""

    waiting: list[Layer]
    room: int = MOST
    seen: set = field(default_factory=set)

    def __iter__(self) -> Iterator[Layer]:
        while self.waiting:
            layer = self.waiting.pop()
            key = (hash(layer.text), len(layer.text), int(layer.first[0]), int(layer.last[-1])) if layer.text else None
            if key is None or key in self.seen:
                continue
            self.seen.add(key)
            yield layer
            self.waiting += unescaped(layer)
            self.waiting += decoded(layer)
            packed = list(unpacked(layer, self.room))
            self.room -= sum(len(p.text) for p in packed)
            self.waiting += packed


def secrets_in(text: str) -> list[dict]:
    """All secrets of a text by place: those readable as it stands (``layers`` is empty) and the wrapped ones."""
    found = {(start, end, kind): "" for kind, start, end in scan(text)}
    if any(sign.search(text) for sign in WRAPPED):
        places = np.arange(len(text) + 1, dtype=np.int32)
        for layer in Worklist([Layer(text, places[:-1], places[1:])]):
            if layer.wrapped:
                for kind, start, end in scan(layer.text):
                    found.setdefault((int(layer.first[start]), int(layer.last[end - 1]), kind), ">".join(layer.wrapped))
    order = list(KINDS)
    return [{"kind": kind, "start": start, "end": end, "layers": layers} for (start, end, kind), layers in
            sorted(found.items(), key=lambda s: (s[0][0], order.index(s[0][2]), s[0][1]))]


@F.arrow_udf(SECRETS)
def _secrets(texts: pa.Array) -> pa.Array:
    return pa.array([secrets_in(t.as_py() or "") for t in texts], _SECRETS)


def with_secrets(docs: DataFrame, *, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets of each text: kind, start and end in characters, and the layers around it.

    ``layers`` is empty for a secret readable as it stands, else for example
    ``base64>gzip``, outermost first. A null text has no secrets. Every row is
    treated on its own, repeated ones included.
    """
    return docs.withColumn(out, _secrets(F.col(text)))


def _listed(secrets: Column) -> Column:
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: readable secrets by kind and their digest, and the places of all secrets, wrapped ones too."""
    found = with_secrets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    readable = found.select("doc_id", "secrets", F.filter("secrets", lambda s: s["layers"] == "").alias("plain"))
    return readable.select(
        "doc_id",
        *[F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secret report of ``documents``."""
    return secret_report(read_table(spark, folder, "documents"))
