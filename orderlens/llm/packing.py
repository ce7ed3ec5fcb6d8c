"""Packing tokenized documents into sequences of a fixed length.

Documents become pieces of at most `capacity` tokens. Every task packs its own pieces by best fit
and emits the bins that are nearly full; the underfull rest are themselves items, which fewer tasks
pack again, until one task holds them all or another round no longer helps.
"""

from __future__ import annotations

import array
import functools
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import Remembered, checkpointed, document_columns, load_tokenizer, row_groups

#: How byte-level tokenizers split text before they merge.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two other characters always starts a new token, so texts are cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RARE_SPACE = re.compile(r"[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


@functools.cache
def _chunk_encoder(path: str) -> Callable[[list[str]], Iterator[bytes]]:
    """A function for the ids of chunks. Plain Latin ones are merged by `tiktoken`, which is faster, from
    the same vocabulary; other scripts and special strings go through the tokenizer itself."""
    tokenizer = load_tokenizer(path)
    merger = _fast_merger(path)

    def encode(chunks: list[str]) -> Iterator[bytes]:
        plain = [merger is not None and "<|" not in chunk and max(chunk, default="") < "\u0250" for chunk in chunks]
        others = [chunk for chunk, fast in zip(chunks, plain) if not fast]
        slow = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for chunk, fast in zip(chunks, plain):
            yield array.array("I", merger.encode_ordinary(chunk) if fast else next(slow).ids).tobytes()

    return encode


def chunk_ids(path: str) -> Remembered:
    """The ids of chunks by the tokenizer in the file `path`. Each task has its own, so that a worker
    process keeps no chunks after the task, when it may do other work."""
    return Remembered(_chunk_encoder(path), entries=200_000)


def _fast_merger(path: str) -> tiktoken.Encoding | None:
    """The same byte-pair merges in `tiktoken`, or None if the file does not number its tokens in
    the order of its merges, splits text otherwise or normalizes it."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, splitter = content["model"], content.get("pre_tokenizer") or {}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model.get("merges", [])]
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    same_split = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    if not ids or ids != sorted(ids) or not same_split or content.get("normalizer"):
        return None
    # printable bytes stand for themselves in the file, the others for characters from U+0100 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    added = {token["content"] for token in content.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode_texts(texts: list[str], known: Remembered) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit numbers.

    For byte-level BPE without a normalizer, where a lone space opens the next token: the ids of
    the chunks between such spaces, joined, are the ids of the text. `known` comes from `chunk_ids`.
    """
    return [b"".join(ids) for ids in known.values([_chunks(text) for text in texts])]


def _chunks(text: str) -> list[str]:
    uneven = "  " in text or " \n" in text or "\n " in text or text.endswith(" ")
    if not uneven and not _RARE_SPACE.search(text):
        return text.replace(" ", "\0 ").split("\0")
    first, *rest = _CUT.split(text)
    return [first, *(" " + chunk for chunk in rest)]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """One row per piece: the document's id, piece, start, length and ids (binary, 32-bit each).

    A document is its text's ids and then `end_id`; a null text is empty. Only documents of more
    than `capacity` tokens are cut, into pieces of `capacity`, of which the first may be shorter.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_ids(tokenizer_path)
        for rows in row_groups(batches):
            pieces = []
            texts = rows.column("text").to_pylist()
            for row, ids in enumerate(encode_texts([text or "" for text in texts], known)):
                ids += end
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    pieces.append((row, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            row, piece, start, length, ids = (pa.array(values) for values in zip(*pieces))
            columns = [rows.column("doc_id").take(row), piece.cast(pa.int32()), start, length, ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item numbers: largest items first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has exactly r left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if not 0 < size <= capacity:
            raise ValueError(f"length {size} does not fit into sequences of {capacity}")
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def pack(items: DataFrame, capacity: int = 2048, full_at: float = 0.995, block: int = 50_000) -> DataFrame:
    """The rows of `items`, which have a positive `length`, with sequence_id and offset.

    Offsets in a sequence are gapless from 0. A task packs at most `block` items or bins at once, and
    fewer if their content takes more than 16 MB.
    Bins filled to `full_at` are done after a round; the others meet in later rounds, in as few
    tasks as blocks, until a round in one task, or one that saves under a hundredth of the bins.
    """
    content = F.struct(*(items[name] for name in items.columns))
    bins = checkpointed(_round(items.select(F.col("length").alias("fill"), F.array(content).alias("content")), capacity, block))
    done = []
    while True:
        is_full = F.col("fill") >= int(full_at * capacity)
        done.append(bins.where(is_full))
        rest = bins.where(~is_full)
        left = rest.count()
        tasks = -(-left // block)
        if left > 1:
            # numbers in place of keys: a repeated or null key could gather in one task
            spread = rest.withColumn("n", F.monotonically_increasing_id()).repartition(tasks, "n").drop("n")
            bins = checkpointed(_round(spread, capacity, block))
            if tasks > 1 and bins.count() < 0.99 * left:
                continue
            rest = bins
        done.append(rest)
        break
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionAll(part)
    lengths = F.transform("content", lambda item: item["length"])
    offsets = F.transform(
        lengths, lambda _, i: F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0).cast("long"), lambda a, b: a + b)
    )
    numbered = packed.select(
        F.monotonically_increasing_id().alias("sequence_id"), F.arrays_zip("content", offsets.alias("offset")).alias("item")
    ).select("sequence_id", F.explode("item").alias("item"))
    return numbered.select("item.content.*", "sequence_id", F.col("item.offset").alias("offset"))


def _round(bins: DataFrame, capacity: int, block: int) -> DataFrame:
    """Bins packed into fuller bins, within each task."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, block):
            fills = table["fill"].to_pylist()
            groups = best_fit(fills, capacity)
            content = table["content"].combine_chunks()
            if isinstance(content, pa.ChunkedArray):
                content = content.chunk(0)
            order = np.fromiter((i for group in groups for i in group), np.int64)
            taken = content.take(pa.array(order))
            ends = np.cumsum([len(group) for group in groups])
            starts = np.concatenate([[0], taken.value_lengths().to_numpy().cumsum()])[np.concatenate([[0], ends])]
            merged = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), taken.flatten())
            filled = pa.array([sum(fills[i] for i in group) for group in groups], pa.int64())
            yield pa.RecordBatch.from_arrays([filled, merged], names=["fill", "content"])

    return bins.mapInArrow(merge, bins.schema)


def _blocks(batches: Iterable[pa.RecordBatch], block: int, most_bytes: int = 2**24) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    n_rows = n_bytes = 0
    for batch in row_groups(batches):
        held.append(batch)
        n_rows, n_bytes = n_rows + batch.num_rows, n_bytes + batch.nbytes
        if n_rows >= block or n_bytes >= most_bytes:
            yield pa.Table.from_batches(held)
            held, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(held)
