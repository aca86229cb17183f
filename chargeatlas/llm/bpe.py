"""Byte-level BPE encoding and decoding using a given table of merge ranks."""

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from chargeatlas.functions.columns import ColumnOrName
from chargeatlas.llm.batches import to_list_array, chunk_by_size
from chargeatlas.llm.documents import sanitize_text

# Maps each token's bytes to its merge rank, which is also its token id.
Ranks = Mapping[bytes, int]

# Pre-tokenization pattern for the default rank file. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_NO_MERGE = 1 << 62
# Limits for the per-task token id cache. Only word-sized pieces are cached.
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 40
_CHUNK_BYTES = 1 << 19


def read_ranks(path: str | None = None) -> Ranks:
    """Read a file with a base64 token and its rank on each line, by default from TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_RANK_FILE), "rb"
    ) as file:
        entries = [line.split() for line in file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the leftmost lowest-ranked pair.

    Uses a segment tree with one leaf per byte position. The leaf at the start of each current
    token holds ``rank * size + position`` for the pair starting there, so the minimum at the root
    identifies the next merge. Each merge updates three leaves, giving O(size log size) per piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    tree = [_NO_MERGE] * size
    tree += [
        get_rank(piece[pos : pos + 2], _NO_MERGE) * size + pos
        for pos in range(size - 1)
    ]
    tree.append(_NO_MERGE)
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < _NO_MERGE:
        start = tree[1] % size
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        updates = [(right_start, size + 1), (start, next_start[end])]
        if start:
            updates.append((prev_start[start], end))
        for pos, stop in updates:
            rank = get_rank(piece[pos:stop]) if stop <= size else None
            node = size + pos
            min_key = _NO_MERGE if rank is None else rank * size + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _TokenIdCache(dict):
    """Bounded cache of packed 32-bit token ids by piece. Long pieces are encoded but not cached."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", merge_piece(piece.encode(), self._ranks)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def _make_encoder(ranks: Ranks, pattern: str) -> Callable[[pa.Array], pa.Array]:
    splitter = regex.compile(pattern)
    encode_piece = _TokenIdCache(ranks).__getitem__

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, sizes = bytearray(), []
        for text in texts:
            packed = b"".join(
                map(encode_piece, splitter.findall(text.as_py(), concurrent=False))
            )
            ids += packed
            sizes.append(len(packed) // 4)
        return to_list_array(np.frombuffer(ids, np.int32), sizes)

    return encode_texts


def _make_decoder(ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        pieces = tokens.take(pc.if_else(is_in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(pieces, id_lists.value_lengths().fill_null(0)), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode_lists


def encode(text: ColumnOrName, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode each full text as token ids (empty for null), without special-token handling."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_encoder(ranks, pattern), batches)

    return arrow_udf(encode_batches, "array<int>")(sanitize_text(text))


def decode(ids: ColumnOrName, ranks: Ranks) -> Column:
    """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
    return arrow_udf(_make_decoder(ranks), "binary")(ids)


def tokenize(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``, with a round-trip check.

    ``decoded`` holds the decoded bytes and ``round_trips`` is true if they equal the text. Null
    and empty texts have no tokens and decode to empty bytes. Texts and words are never truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    No shuffle is needed.
    """

    # Encode and decode in one pass, as separate UDFs would need two Python workers per task.
    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_texts = _make_encoder(ranks, pattern)
        decode_lists = _make_decoder(ranks)
        for batch in batches:
            for chunk in chunk_by_size(pc.binary_length(batch["text"]), _CHUNK_BYTES):
                ids = encode_texts(batch["text"][chunk])
                decoded = decode_lists(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "decoded": decoded,
                        "round_trips": pc.equal(
                            decoded, batch["text"][chunk].cast(pa.binary())
                        ),
                    }
                )

    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(
        encode_and_decode,
        "doc_id long, token_ids array<int>, n_tokens long, decoded binary, round_trips boolean",
    )
