import os
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import documents, prose
from tickframe.llm.queries import END_ID, TOKENIZER_FILE, read_table, token_digests
from tickframe.llm.token_files import (
    StorageLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's  CAFÉ, cafe\u0301 \u0301x ΟΔΟΣ 12'll 😀\u00a0no\u2003break\x1cword\x85end",
    "a <|endoftext|>b <|startoftext|>",
    "sepa\x01rator \x01 \x00",
    "J\u030c Ab.'s x.<|endoftext|> A,b!?c <|ENDOFTEXT|> Xa.\u0301",
    "x" * 20_000,
    prose(1, 30_000),
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(texts, name: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def get_start_offsets(sequences: list[list[int]]) -> list[int]:
    return list(accumulate(map(len, sequences[:-1]), initial=0))


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_encoding_in_id_order(
    spark, tmp_path, name, by_word
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -2),
        (50, "twice"),
        (50, "twice"),
        (None, "nameless"),
    ]
    write_token_files(
        documents(spark, rows[::-1]),
        str(tmp_path),
        get_tokenizer_path(name),
        END_ID,
        by_word,
        shards=4,
    )
    sequences = reference_encode([text for _, text in rows], name)
    assert to_sorted_tuples(
        read_token_files(spark, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "token_ids",
    ) == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(
            get_start_offsets(sequences), rows, sequences
        )
    ]


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_small_row_groups_and_page_indexes(
    spark, tmp_path, encoding, stored, capsys
):
    texts = [prose(seed, 100) for seed in range(400)]
    layout = StorageLayout(encoding, row_group_bytes=32_000, page_bytes=8_000)
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, enumerate(texts)),
        output_dir,
        get_tokenizer_path(),
        END_ID,
        shards=3,
        layout=layout,
    )
    for path in tmp_path.glob("shards/*.parquet"):
        metadata = pq.read_metadata(path)
        id_column = metadata.row_group(0).column(0)
        tokens_column = metadata.row_group(0).column(4)
        assert metadata.num_row_groups > 1 and stored in tokens_column.encodings
        assert id_column.has_column_index and tokens_column.has_offset_index
    read_token_files(spark, output_dir).where("doc_id = 7").drop("token_ids").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan
    token_stream = [token for ids in reference_encode(texts) for token in ids]
    slices = to_sorted_tuples(
        read_token_range(spark, output_dir, 1_234, 120_000), "start", "token_ids"
    )
    assert [token for _, ids in slices for token in ids] == token_stream[1_234:120_000]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path(), END_ID)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_range(spark, str(tmp_path), 0, 10).isEmpty()


def test_digests_match_reference_encoding(spark, small_dir):
    doc_ids, texts = zip(
        *to_sorted_tuples(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    sequences = reference_encode(texts)
    assert to_sorted_tuples(token_digests(spark, small_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in zip(doc_ids, get_start_offsets(sequences), sequences)
    ]
