"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of ids.

Level 0 holds the lowest bits of every id. A continuation bitmap flags the ids that have more bits,
which are stored in the next level. An id's position there is its rank (the number of set flags
before its own), which a rank directory provides in constant time. Each level is a dict of:

``width``   bits per chunk
``chunks``  the chunks, bit-packed in little-endian order, followed by eight padding bytes
``more``    the continuation bitmap, padded to whole blocks of 512 bits; empty in the last level
``ranks``   the number of set flags before each block, as little-endian 32-bit integers
"""

import numpy as np

LEVELS_TYPE = "array<struct<width:int, chunks:binary, more:binary, ranks:binary>>"

_BLOCK_WORDS = 8
_BITS_PER_FLAG = 1 + 32 / (64 * _BLOCK_WORDS)


def choose_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimise the encoded size of ``ids``."""
    bit_length_counts = np.bincount(np.frexp(ids | 1)[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    n_longer_than = len(ids) - np.cumsum(bit_length_counts)
    best = {}
    for low in reversed(range(max_bits)):
        candidates = [(n_longer_than[low] * (max_bits - low), [max_bits - low])]
        for high, (remaining_bits, widths) in best.items():
            level_bits = n_longer_than[low] * (high - low + _BITS_PER_FLAG)
            candidates.append((level_bits + remaining_bits, [high - low, *widths]))
        best[low] = min(candidates)
    return best[0][1]


def encode(ids: np.ndarray) -> list[dict]:
    """Encode unsigned 32-bit ids as a list of levels."""
    levels = []
    for width in choose_chunk_widths(ids):
        chunks = _pack_chunks(ids & np.uint32((1 << width) - 1), width)
        ids = ids >> np.uint32(width)
        has_more = ids > 0
        ids = np.compress(has_more, ids)
        bitmap = np.packbits(has_more, bitorder="little").tobytes() if len(ids) else b""
        bitmap += bytes(-len(bitmap) % (8 * _BLOCK_WORDS))
        popcounts = (
            np.bitwise_count(np.frombuffer(bitmap, "<u8"))
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1)
        )
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
        levels.append(
            {"width": width, "chunks": chunks, "more": bitmap, "ranks": ranks}
        )
    return levels


def decode_ids_at(levels: list[dict], positions: np.ndarray) -> np.ndarray:
    """Decode the ids at ``positions``, with one chunk read and rank query per level an id spans."""
    level, *higher_levels = levels
    ids = _read_chunks_at(level, positions)
    if higher_levels:
        flags = np.frombuffer(level["more"], np.uint8)[positions >> 3] >> (
            positions & 7
        )
        continued = np.flatnonzero(flags & 1)
        ids[continued] |= (
            decode_ids_at(
                higher_levels, _count_flags_before(level, positions[continued])
            )
            << level["width"]
        )
    return ids


def decode(levels: list[dict], count: int) -> np.ndarray:
    """Decode all ``count`` ids in order. Sequential decoding does not need the rank directory."""
    level, *higher_levels = levels
    ids = _read_chunks_at(level, np.arange(count))
    if higher_levels:
        flags = np.unpackbits(np.frombuffer(level["more"], np.uint8), bitorder="little")
        continued = np.flatnonzero(flags.view(bool))
        ids[continued] |= decode(higher_levels, len(continued)) << level["width"]
    return ids


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack ``chunks``, vectorised over groups of 64, which each fill exactly ``width`` words."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 64)
        words[word_idx] |= lane << shift
        if shift + width > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return words.T.tobytes() + bytes(8)


def _read_chunks_at(level: dict, positions: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(
        len(level["chunks"]) - 7, "<i8", level["chunks"], strides=(1,)
    )
    bit_offsets = positions * level["width"]
    return (
        (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7))
        & ((1 << level["width"]) - 1)
    ).astype("<u4")


def _count_flags_before(level: dict, positions: np.ndarray) -> np.ndarray:
    block_idx, bit_offsets = np.divmod(positions, 64 * _BLOCK_WORDS)
    words = np.frombuffer(level["more"], "<u8").reshape(-1, _BLOCK_WORDS)[block_idx]
    prefix_lengths = np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
    prefix_bits = np.where(
        prefix_lengths > 0, words << (-prefix_lengths % 64).astype(np.uint64), 0
    )
    rank_in_block = np.bitwise_count(prefix_bits).sum(axis=1, dtype=np.int64)
    return np.frombuffer(level["ranks"], "<u4")[block_idx] + rank_in_block
