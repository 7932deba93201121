"""Token ids in compact binary blocks.

Within a block of about a million tokens, ids are replaced by their frequency
rank, so common tokens get small numbers. The ranks are written in a
byte-aligned variable-length code: each number takes one to four data bytes,
and its length is kept apart in two bits of a control byte, four numbers to a
control byte. Keeping lengths and data apart lets numpy decode a block with one
table lookup per control byte and a few array operations, without a loop over
numbers.

A packed corpus is a folder of Parquet files, so it can lie on any storage that
Spark writes to. Its rows are blocks: runs of documents in ascending order of
id. ``control`` and ``data`` hold the code, ``rank_control`` and ``rank_data``
the id of each rank in the same code, ``doc_ids`` and ``lengths`` the
documents' ids and token counts; ``shard`` and ``shard_start`` place the block
in the corpus. Every block carries its own ranks: they fit its text, a block
can be read alone, and the corpus is tokenized only once.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barkeep.llm.tables import read_table
from barkeep.session import new_work_dir

END_ID = 0
BLOCK_IDS = 1 << 20
#: Text that is encoded at once.
TEXT_BYTES = 1 << 21
#: Lengths (1 to 4) of the four numbers that a control byte describes.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``numbers``."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros((-(-len(numbers) // 4), 4), dtype=np.uint8)
    fours.ravel()[: len(numbers)] = extra
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a block."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    out = np.zeros(n, dtype=np.uint32)
    for byte in range(int(lengths.max(initial=1))):
        out |= padded[starts + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out & MASKS[lengths]


LETTER, DIGIT, MARK, SPACE, BREAK, OTHER = range(6)
#: What each byte is. An apostrophe may belong to the letters after it, and a byte beyond ASCII may be anything.
KINDS = np.array([SPACE if c == " " else BREAK if c in "\t\n\r" else DIGIT if "0" <= c <= "9" else LETTER if "a" <= c.lower() <= "z"
                  else MARK if "!" <= c <= "~" and c != "'" else OTHER for c in map(chr, range(256))], dtype=np.uint8)
#: Whether a piece ends between two bytes of these kinds.
PARTED = np.zeros((6, 6), dtype=bool)
PARTED[:MARK + 1, :BREAK + 1] = True
PARTED[range(3), range(3)] = False


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each of the UTF-8 bytes ``data``; see ``PieceEncoder``."""
    kinds = KINDS[data]
    starts = np.ones(len(data), dtype=bool)
    starts[1:] = PARTED[kinds[:-1], kinds[1:]]
    space = np.flatnonzero(kinds[3:] == SPACE) + 3
    last, second, third = data[space - 1], data[space - 2], data[space - 3]
    blank = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))  # all white space beyond ASCII begins so
    starts[space] |= (last == ord("'")) | ((last >= 0x80) & ~blank)
    if len(data) > 2:  # a single line break ends a piece
        starts[2:] |= (kinds[:-2] <= MARK) & (kinds[1:-1] == BREAK) & (kinds[2:] <= MARK)
    return starts


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer never merges letters, digits and marks with each other,
    nor any of them with white space after it (in a run of white space the
    last character depends on what follows). So texts are cut there, and the
    ids of the pieces are put together. A text that names an added token, such
    as a special one, is encoded whole: the name gets its own id and parts the
    text. The ids of known short pieces are kept: when ``KEPT`` are known they
    become the old generation, from which those still in use return.
    """

    KEPT = 300_000
    SHORT = 64
    AT_ONCE = 10_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct ``pieces``."""
        if len(self.known) > self.KEPT:
            self.known, self.old = {}, self.known
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        unseen = []
        for i in new:
            found[i] = self.old.get(pieces[i])
            if found[i] is None:
                unseen.append(i)
        for at in range(0, len(unseen), self.AT_ONCE):
            some = unseen[at:at + self.AT_ONCE]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([pieces[i] for i in some], add_special_tokens=False), strict=True):
                found[i] = array("I", e.ids).tobytes()
        self.known.update((pieces[i], found[i]) for i in new if len(pieces[i]) <= self.SHORT)
        return found

    def encode_column(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array of unsigned 32-bit integers, each text's with the end id, and their numbers.

        Null is empty text.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        _, offsets, values = texts.buffers()
        edges = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(values or b"", dtype=np.uint8)[edges[0]:edges[-1]]
        begins, ends = edges[:-1] - edges[0], edges[1:] - edges[0]
        starts = piece_starts(data)
        named = np.zeros(len(texts), dtype=bool)
        for name in self.names:
            named |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(named):
            starts[begins[i]:ends[i]] = False
        starts[begins[ends > begins]] = True
        cuts = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        found = [*self._ids(pieces.dictionary.to_pylist()), END_ID.to_bytes(4, "little")]
        lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found)) // 4
        # each text is its pieces and the end id, which stands last among the distinct ones
        last = np.searchsorted(cuts[:-1], ends)
        order = np.insert(pieces.indices.to_numpy(), last, len(found) - 1)
        counts = lengths[order]
        upto = np.cumsum(counts, dtype=np.int32)
        places = np.repeat((np.cumsum(lengths, dtype=np.int32) - lengths)[order] - (upto - counts), counts)
        places += np.arange(len(places), dtype=np.int32)
        return np.frombuffer(b"".join(found), dtype="<u4")[places], np.diff(upto[last + np.arange(len(last))], prepend=0)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text its ids and the end id, as unsigned 32-bit integers; null is empty text."""
        ids, sizes = self.encode_column(pa.array(texts, pa.string()))
        return np.split(ids, np.cumsum(sizes)[:-1])


def short_runs(texts: pa.StringArray, most: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive runs with up to ``most`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        past = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield at, past - at
        at = past


@cache
def encoder_for(definition: str) -> PieceEncoder:
    """One encoder for each worker process, whose known pieces serve later tasks too."""
    return PieceEncoder(definition)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Code of the ids' frequency ranks, then code of the id of each rank (control and data bytes of both)."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    by_use = used[np.argsort(-counts[used], kind="stable")]
    ranks = np.zeros(len(counts), dtype=np.uint32)
    ranks[by_use] = np.arange(len(by_use))
    return *encode_numbers(ranks[ids]), *encode_numbers(by_use)


def decode_ids(control: bytes, data: bytes, n: int, rank_control: bytes, rank_data: bytes) -> np.ndarray:
    ranks = decode_numbers(control, data, n)
    return decode_numbers(rank_control, rank_data, int(ranks.max(initial=0)) + 1)[ranks]


BLOCK_SCHEMA = ("shard int, shard_start long, doc_ids array<long>, lengths array<long>, "
                "control binary, data binary, rank_control binary, rank_data binary")


def pack_documents(docs: DataFrame, definition: str, target: str, *, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write them to the new folder ``target`` in ascending order of id.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Null ids
    come first; rows that share an id keep a fixed order by their text's hash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = encoder_for(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            control, data, rank_control, rank_data = encode_ids(np.concatenate(parts))
            row = {"shard": shard, "shard_start": start, "doc_ids": list(doc_ids), "lengths": list(lengths),
                   "control": control, "data": data, "rank_control": rank_control, "rank_data": rank_data}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary()),
                            ("rank_control", pa.binary()), ("rank_data", pa.binary())])
        for batch in batches:
            for at, rows in short_runs(batch.column(1), TEXT_BYTES):
                some = batch.slice(at, rows)
                doc_ids += some.column(0).to_pylist()
                ids, sizes = encoder.encode_column(some.column(1))
                parts.append(ids)
                lengths += sizes.tolist()
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    doc_ids, lengths, parts, size = [], [], [], 0
        if parts:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(target)


def read_packed(spark: SparkSession, source: str) -> DataFrame:
    """The documents of a packed corpus: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the document's ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(source)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # one row per written file

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths)
                tokens = decode_ids(row.control, row.data, int(lengths.sum()), row.rank_control, row.rank_data)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                    "start": row.start + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(part.tobytes()) for part in np.split(tokens, ends[:-1])],
                })

    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths",
        "control", "data", "rank_control", "rank_data")
    return placed.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, **columns: str) -> DataFrame:
    """Pack ``docs`` into a new folder and read them back.

    ``tokenizer`` is the definition's path, by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    target = new_work_dir(spark, "packed-tokens")
    pack_documents(docs, definition, target, **columns)
    return read_packed(spark, target)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as packed token ids, read back from the written blocks."""
    return packed_documents(read_table(spark, folder, "documents"))
