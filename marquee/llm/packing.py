"""Packing of tokenised documents into fixed-length sequences, by bound-certified repacking.

Pieces are dealt to groups of bounded size, and each group packs its own by
best-fit decreasing. Dual feasible functions give a lower bound on the number
of sequences that the group needs; a group that meets its bound is certified.
The emptiest sequences of all groups, more of them where a gap to the bound is
left, exchange their pieces and are packed again until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed, free_name, text_or_empty
from marquee.llm.tokens import SharedEncoder

PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
GROUP_PIECES = 50_000


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: the document's ids and ``end_id``, cut only where longer than ``capacity``.

    All pieces but the first hold exactly ``capacity`` ids. A null text counts
    as empty and gives one piece with ``end_id`` alone.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.get().encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text)
                ids.append(end_id)
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECES.values(), strict=True)], list(PIECES))

    fields = ", ".join(f"{name} {'int' if kind == pa.int32() else 'long'}" for name, kind in PIECES.items())
    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(cut, fields)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that pieces need, as the best of a family of dual feasible functions.

    For each t up to half the capacity: pieces longer than capacity - t need a
    sequence each, those shorter than t count nothing, the rest their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    middle = total[capacity - t] - total[t - 1]
    return int((number[-1] - number[capacity - t] + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; longest first, each into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room for exactly r more ids
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        if left := room - size:
            by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset


def released(lengths: np.ndarray, sequence: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces to exchange: those of the emptiest sequences, whose joint room could save
    one sequence, and one more for each that the group lies above its bound."""
    room = capacity - np.bincount(sequence, weights=lengths).astype("int64")
    gap = len(room) - least_sequences(lengths, capacity)
    emptiest = np.argsort(-room, kind="stable")
    enough = np.searchsorted(np.cumsum(room[emptiest]), (gap + 1) * capacity) + 1
    give = np.zeros(len(room), bool)
    give[emptiest[:enough]] = True
    return (give & (room > 0))[sequence]


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with an integer ``length`` up to ``capacity``) plus ``sequence_id`` and ``offset``.

    Every row is placed once, repeated rows too. Groups hold about
    ``group_pieces`` rows, so no task depends on the size of the input.
    Existing columns ``sequence_id`` and ``offset`` are replaced; all others stay.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns, group_name, open_name = pieces.columns, free_name(pieces, "packing_group"), free_name(pieces, "packing_open")
    pool, placed, last_round, before = checkpointed(pieces), [], False, None
    for turn in range(128):
        count = pool.count()
        groups = max(1, -(-count // group_pieces))
        last_round = groups == 1 or (before is not None and count > before / 2)

        def place(group):
            lengths = group["length"].to_numpy().astype("int64")
            sequence, offset = best_fit_decreasing(lengths, capacity)
            open_again = np.zeros(len(lengths), bool) if last_round else released(lengths, sequence, capacity)
            first = (turn << 56) + (group[group_name][0].as_py() << 28)
            placed_at = {"sequence_id": first + sequence, "offset": offset, open_name: open_again}
            for name, values in placed_at.items():
                group = group.append_column(name, pa.array(values))
            return group.drop_columns(group_name)

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
        # A random deal: equal pieces, such as copies of one document, spread over all groups.
        dealt = pool.withColumn(group_name, F.floor(F.rand(turn) * groups).cast("int"))
        packed = checkpointed(dealt.groupBy(group_name).applyInArrow(place, f"{fields}, sequence_id long, offset long, {open_name} boolean"))
        placed.append(packed.filter(~F.col(open_name)).drop(open_name))
        if last_round:
            break
        pool, before = packed.filter(open_name).select(columns), count
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result
