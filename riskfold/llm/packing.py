"""Packing tokenised documents into training sequences.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are packed by
hierarchical residual packing: every partition packs its own pieces best-fit, longest first;
bins that are nearly full are done, the others go on as items of their summed length and meet
those of other partitions in the next round. Only bins travel between rounds, partitions keep
a bounded number of rows, and no task ever sees all pieces.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import stored

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bins with at most this share of their room left are done before the last round.
NEARLY_FULL = 0.005
#: Open bins that one task packs in a later round.
BINS_PER_TASK = 200_000
MOST_ROUNDS = 6


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` rank file.

    The tokenizer's own ``.json`` file beside it names the tokens that were added to the
    vocabulary. Where a text holds one, it is that token, as the tokenizer has it.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as settings:
        added = {token["content"]: token["id"] for token in json.load(settings)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, and the rest as the first."""
    full, rest = divmod(length, capacity)
    return [rest] * bool(rest) + [capacity] * full


def _pieces(batches: Iterator[pd.DataFrame], ranks_file: str, end_id: int, capacity: int) -> Iterator[pd.DataFrame]:
    encode = encoder(ranks_file).encode_to_numpy
    for docs in batches:
        for at in range(0, len(docs), 500):
            rows = []
            for doc_id, text in docs.iloc[at:at + 500].itertuples(index=False):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, ids[start:start + length].tobytes()))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, ranks_file: str | None = None, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` holds a piece's token ids as little-endian 32-bit integers. Each document ends
    with ``end_id``; a null or empty text is that id alone. Whole texts are tokenised, with the
    vocabulary file ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR unless another is named. It and
    the ``.json`` file beside it must be at that place on every executor.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Nullable integers, so that a null id doesn't turn the others into floats.
    cut = partial(_pieces, ranks_file=ranks_file, end_id=end_id, capacity=capacity)
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    pieces = texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(id_type))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item numbers: items go, longest first, where they leave the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has r tokens of room
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > length:
            with_room[room - length].append(at)
            open_rooms |= 1 << (room - length)
    return bins


def _pack(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """One best-fit round over a partition's bins. ``rows`` are a bin's pieces, ``offsets`` their places."""
    batches = list(batches)
    if not batches:
        return
    bins = pd.concat(batches, ignore_index=True)
    lengths = bins["length"].to_numpy(np.int64)
    rows, offsets = bins["rows"].tolist(), bins["offsets"].tolist()
    packed = []
    for together in best_fit(lengths.tolist(), capacity):
        ends = np.cumsum(lengths[together])
        starts = ends - lengths[together]
        packed.append((int(ends[-1]), np.concatenate([rows[i] for i in together]),
                       np.concatenate([offsets[i] + at for i, at in zip(together, starts)])))
        if len(packed) == 20_000:
            yield pd.DataFrame(packed, columns=["length", "rows", "offsets"])
            packed = []
    yield pd.DataFrame(packed, columns=["length", "rows", "offsets"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence and their place in it.

    Every row needs a ``length`` from 1 to ``capacity``; other columns are free and stay.
    Repeated rows are packed like any other. An empty table gives an empty result.
    """
    made = ("sequence_id", "offset", "_row")
    kept = stored(pieces.drop(*made).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    bins = kept.select("length", F.array("_row").alias("rows"), F.array(F.lit(0).cast("long")).alias("offsets"))
    full = capacity * (1 - NEARLY_FULL)
    rounds, before = [], None
    while True:
        packed = stored(bins.mapInPandas(partial(_pack, capacity=capacity),
                                         "length long, rows array<long>, offsets array<long>"), "packing")
        rounds.append(packed)
        left = packed.where(F.col("length") < full)
        n = left.count()
        # A round that closes next to no bins ends the merging: the rest doesn't fit together.
        if n <= 1 or (before and n > 0.98 * before) or len(rounds) == MOST_ROUNDS:
            break
        before = n
        bins = left.repartition(-(-n // BINS_PER_TASK), F.xxhash64("rows", F.lit(len(rounds))))
    bins = rounds[-1]
    for earlier in rounds[:-1]:
        bins = bins.union(earlier.where(F.col("length") >= full))
    places = (bins.withColumn("sequence_id", F.monotonically_increasing_id())
              .select("sequence_id", F.explode(F.arrays_zip("rows", "offsets")).alias("at"))
              .select("sequence_id", F.col("at.offsets").alias("offset"), F.col("at.rows").alias("_row")))
    return kept.join(stored(places, "packing"), "_row").drop("_row")
