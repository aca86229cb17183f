import base64
import hashlib
import struct
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas.llm import bpe, queries
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_rows,
    make_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)

RANKS = bpe.read_ranks()
REFERENCE_ENCODING = tiktoken.Encoding(
    "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def reference_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not pairs:
            return [ranks[part] for part in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=12),
    st.text("ab", min_size=5, max_size=40),
)
def test_merges_leftmost_lowest_rank_pair_first(merges, piece):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    assert bpe.merge_piece(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


def test_piece_in_vocabulary_skips_merging():
    assert bpe.merge_piece(b"abc", {b"a": 0, b"b": 1, b"c": 2, b"abc": 3}) == [3]


def test_merges_long_piece_without_truncation():
    ids = bpe.merge_piece(b"ab" * 100_000, RANKS)
    assert REFERENCE_ENCODING.decode_bytes(ids) == b"ab" * 100_000


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["none", "odd"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, rows):
    unicode_text = "\x1c\x85\u2028 ٣३ e\u0301\ufeff"
    texts = ["it's  I'LL <|endoftext|>   \n\n x ", "a" * 5_001, unicode_text]
    rows = rows and [*rows, *enumerate(texts)]
    expected = [
        (
            doc_id,
            ids := REFERENCE_ENCODING.encode_ordinary(text or ""),
            len(ids),
            (text or "").encode(),
            True,
        )
        for doc_id, text in rows
    ]
    assert_rows(bpe.tokenize(documents(spark, rows), RANKS), expected)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_rows(bpe.tokenize(docs, RANKS), "decoded") == [
        ("a\ufffdb".encode(),)
    ]


def test_encode_decode_column_functions_round_trip(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    decoded = bpe.decode(bpe.encode("text", RANKS), RANKS).cast("string")
    assert_rows(
        docs.select("doc_id", decoded),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decode_returns_bytes_or_null_for_unknown_ids(spark):
    partial_utf8_id = RANKS[b"\xc3"]
    id_lists = [[partial_utf8_id], [], None, [-1], [len(RANKS)], [1, None]]
    df = make_df(spark, "n long, ids array<int>", enumerate(id_lists))
    decoded = collect_rows(df.select("n", bpe.decode("ids", RANKS)))
    assert [value for _, value in decoded] == [b"\xc3", b"", None, None, None, None]


def test_read_ranks_rejects_incomplete_byte_vocabulary(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.read_ranks(str(path))


def test_token_digests_match_reference_without_shuffle(spark, data_dir):
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = REFERENCE_ENCODING.encode_ordinary(doc["text"])
        contents = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.token_digests(spark, data_dir)
    assert_rows(result, expected)
    assert "Exchange" not in physical_plan(result)
