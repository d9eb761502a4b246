"""Sequence packing with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the length histogram, which has at most one entry per possible
length regardless of corpus size. Pieces are joined to the plan on length and rank within length.
Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from meterhouse.llm.support.rows import doc_id, with_row_number, unique_column_name
from meterhouse.llm.support.steps import materialize
from meterhouse.llm.support.tasks import Columns, map_chunks, sanitized_text
from meterhouse.llm.tokenizing import ID_TYPE, make_text_encoder
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.session import create_small_dataframe


class Placement(NamedTuple):
    """An assignment of same-length pieces to sequences, starting at rank ``first_rank``.

    Each of ``sequences`` consecutive sequences holds ``repeats`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    repeats: int
    offset: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_seq_len: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``max_seq_len`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``; other columns are
    ignored. Only a document's last piece can be shorter. A null or empty text yields just the EOS
    token. Every row is treated as a document, including duplicates and rows with a null id.
    See :func:`~meterhouse.llm.tokenizing.make_text_encoder` for ``by_word``.
    """
    if max_seq_len < 1:
        raise ValueError("A sequence must hold at least one token")
    encode = make_text_encoder(tokenizer_file, by_word)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        data, byte_bounds = flatten_bytes(encode(chunk["text"]))
        bounds = byte_bounds // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), bounds[1:], eos_id)
        doc_tokens = np.diff(bounds) + 1
        piece_counts = -(-doc_tokens // max_seq_len)
        row = parent_indices(sizes_to_bounds(piece_counts))
        start = max_seq_len * concat_ranges(0, piece_counts)
        length = np.minimum(doc_tokens[row] - start, max_seq_len)
        return {
            "doc_id": chunk["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row],
            "ids": binary_array(ids, sizes_to_bounds(length)),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(
        docs.select(doc_id(), sanitized_text()), tokenize_and_split, schema
    )


def plan_packs(histogram: Mapping[int, int], max_seq_len: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest pack, or to a new pack if they do not fit.

    Packs with the same layout are tracked as one *pattern* with a count and filled together. Each
    length adds at most three patterns, so the plan size is bounded by ``max_seq_len`` alone.
    """
    if not all(
        length is not None and 0 < length <= max_seq_len for length in histogram
    ):
        raise ValueError(f"Every piece must have from 1 to {max_seq_len} tokens")
    patterns: list[tuple[int, int, int]] = []
    placements, next_sequence = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while (remaining := histogram[length] - rank) > 0:
            if patterns and patterns[0][0] + length <= max_seq_len:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
                n_packs, repeats = min(count, remaining), 1
                if n_packs < count:
                    heapq.heappush(
                        patterns,
                        (used_tokens, first_sequence + n_packs, count - n_packs),
                    )
            else:
                # A new pack is the only one with room until no more pieces of this length fit.
                repeats = min(max_seq_len // length, remaining)
                used_tokens = 0
                first_sequence = next_sequence
                n_packs = remaining // repeats
                next_sequence += n_packs
            placements.append(
                Placement(length, rank, first_sequence, n_packs, repeats, used_tokens)
            )
            heapq.heappush(
                patterns, (used_tokens + repeats * length, first_sequence, n_packs)
            )
            rank += n_packs * repeats
    return placements


def pack_pieces(pieces: DataFrame, max_seq_len: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset``, both zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Existing output columns are
    overwritten and all others are preserved. Pieces of equal length are ranked by hash, and
    duplicate rows are placed separately. Empty input produces no sequences. The input is
    materialized to avoid recomputation.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_counts = pieces.select("length").groupBy("length").count()
    placements = plan_packs(dict(length_counts.collect()), max_seq_len)

    rank_col = unique_column_name(pieces, "rank")
    placement_col = unique_column_name(pieces, "place")
    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_small_dataframe(pieces.sparkSession, placements, schema).select(
        struct("*").alias(placement_col)
    )
    ranked = with_row_number(pieces, "length", ["doc_id", "start"], rank_col)

    placement = col(placement_col)
    index = col(rank_col) - placement.first_rank
    join_condition = (col("length") == placement.length) & index.between(
        0, placement.sequences * placement.repeats - 1
    )
    position_cols = {
        "sequence_id": placement.first_sequence
        + call_function("div", index, placement.repeats),
        "offset": placement.offset + index % placement.repeats * placement.length,
    }
    return (
        ranked.join(broadcast_if_small(plan), join_condition)
        .withColumns(position_cols)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_seq_len: int = 2048
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids``, padded to ``max_seq_len``.

    ``n_tokens`` is the token count before padding. ``pieces`` records the location of each
    document piece, for building attention masks and position ids.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, lit(max_seq_len * ID_TYPE.itemsize), padding).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
