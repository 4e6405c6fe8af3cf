"""Documents packed into token windows with as little padding as possible.

Documents are cut into full windows and one rest. Only how many rests there are
of each length reaches the planner: for the longest rest left, a subset-sum
search over a bitset finds the lengths that fill its window closest to the end,
and the pattern repeats while the lengths last. The plan says which rests, by
their rank among those of their length, go where.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.frames import staged
from billwise.llm.tokens import byte_pair_encoder
from billwise.session import ship_package

PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long"
SLICES = 1024
TEXTS_AT_A_TIME = 64


def closest_fill(left: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The multiset of available ``lengths`` (ascending) whose sum comes closest to ``room`` from below.

    ``left`` has how many there are of each. Bit n of the bitset is set once
    some multiset sums to n.
    """
    bits, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        copies, part = min(left[length], room // length), 1
        while copies > 0:
            take = min(part, copies)
            steps.append((length, take, bits))
            bits |= (bits << (length * take)) & mask
            copies, part = copies - take, part * 2
        if bits >> room & 1:
            break
    at, chosen = bits.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def packing_plan(counts: dict[int, int], window: int) -> np.ndarray:
    """Rows (length, first rank, number in a sequence, first sequence, offset) that place every rest.

    ``counts`` has the number of rests of each length from 1 to ``window``.
    """
    left = {length: n for length, n in counts.items() if n}
    used, lengths, sequence, slots = dict.fromkeys(left, 0), sorted(left), 0, []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        pattern = closest_fill(left, lengths, window - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times, offset = min(left[length] // n for length, n in pattern.items()), 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                lengths.remove(length)
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def cut_documents(
    docs: DataFrame, tokenizer: bytes, window: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Token pieces of every document: full windows and a rest, each with start, length and CRC-32 of its ids."""
    schema = PIECE.replace("id long", f"id {docs.schema[id_col].dataType.simpleString()}", 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_A_TIME):
                batch = whole.slice(first, TEXTS_AT_A_TIME)
                rows, spans, ids = [], [], []
                for i, text in enumerate(batch.column("text").to_pylist()):
                    tokens = np.append(encode(text or ""), end_id).astype("<u4")
                    for start in range(0, len(tokens), window):
                        piece = tokens[start : start + window]
                        rows.append(i)
                        spans.append((start, len(piece), zlib.crc32(piece), len(tokens)))
                        if with_ids:
                            ids.append(piece.astype(np.int32))
                columns = [batch.column("id").take(pa.array(rows, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in zip(*spans)]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.record_batch(columns, names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their rank, from 0, among those of equal length.

    Ranks are counted in slices of the pieces, so a very common length is spread over many tasks.
    """
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(SLICES)))
    counts = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("length").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = W.partitionBy("length", "slice").orderBy("id", "start", "ids_crc32")
    ranked = sliced.withColumn("rank", F.row_number().over(inside) - 1).join(before, ["length", "slice"])
    return ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("slice", "before")


def packed(
    docs: DataFrame,
    tokenizer: bytes,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Every token of ``docs`` in exactly one piece, and every piece's place in a sequence.

    ``tokenizer`` is the content of a byte-level BPE ``tokenizer.json``; each
    document's ids end with ``end_id``. A null text counts as empty, repeated
    rows are packed each, and an empty table gives no pieces. Returns (id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset), and the token
    ids of the piece with ``with_ids``. No sequence is longer than ``window``.
    """
    ship_package(docs.sparkSession)
    pieces = staged(cut_documents(docs, tokenizer, window, end_id, id_col, text_col, with_ids))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, window)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = plan[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            at = rank - slot[:, 1]
            sequence, offset = slot[:, 3] + at // slot[:, 2], slot[:, 4] + at % slot[:, 2] * length
            rest = [n for n in batch.schema.names if n != "rank"]
            yield pa.record_batch(
                [*(batch.column(n) for n in rest), pa.array(sequence), pa.array(offset)], [*rest, "sequence_id", "offset"]
            )

    ranked = ranked_by_length(pieces)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank").schema]
    placed = ranked.mapInArrow(place, ", ".join([*columns, "sequence_id long", "offset long"]))
    return placed.withColumnRenamed("id", id_col)
