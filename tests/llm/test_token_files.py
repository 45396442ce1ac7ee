import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linemill.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    pack_ids,
    required_bit_width,
)
from linemill.llm.queries import (
    WORD_TOKENIZER,
    packed_token_index,
    resolve_tokenizer_path,
)
from linemill.llm.token_files import read_token_files, write_token_files
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    make_text_df,
    with_conflicting_columns,
    write_corpus,
)


def reference_token_ids(texts: list[str | None], end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def test_required_bit_width_is_minimal():
    vocab_sizes = [1, 2, 3, 256, 257, 32_000, 49_408, 65_536, 65_537]
    assert [required_bit_width(size) for size in vocab_sizes] == [
        1,
        1,
        2,
        8,
        9,
        15,
        16,
        16,
        17,
    ]


@pytest.mark.parametrize("width", [1, 3, 8, 13, 15, 16, 17, 24, 31])
def test_shard_bit_packs_ids_and_supports_random_access(width):
    n_tokens = np.array([5, 0, 1, 64, 333, 0, 7])
    ids = (
        np.random.default_rng(width)
        .integers(1 << width, size=n_tokens.sum())
        .astype(np.int32)
    )
    expected = b"".join(
        sum(
            int(token) << width * position for position, token in enumerate(block)
        ).to_bytes(-(-len(block) * width // 8), "little")
        for block in np.split(ids, np.cumsum(n_tokens))
    )
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, width)
    writer.add(np.arange(3), ids[:6], n_tokens[:3])
    writer.add(np.arange(3, 7), ids[6:], n_tokens[3:])
    writer.finish()
    content = stream.getvalue().to_pybytes()
    assert content.startswith(expected) and len(content) == len(expected) + 7 * 24 + 16

    reader = ShardReader(pa.BufferReader(content))
    assert reader.blocks(0, 7).tolist() == ids.tolist()
    assert reader.blocks(3, 4).tolist() == ids[6:70].tolist()
    for start, end in [(0, 1), (4, 7), (69, 300), (400, 999), (9, 9)]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_pack_ids_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_ids(np.array([8]), np.array([1]), 3)


@pytest.mark.parametrize(("by_word", "end_id"), [(True, 2), (False, 70_000)])
def test_token_files_match_reference_tokenizer_in_order(
    spark, many_tasks, tmp_path, by_word, end_id
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(rng, 40) for _ in range(200)),
        generate_sentence(rng, 50_000),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, texts).repartition(5), "ids", "start", "shard"
    )
    output_dir = str(tmp_path / "token files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        docs_df, output_dir, tokenizer_path, end_id, by_word, shard_text_bytes=3000
    )
    assert manifest.count() > 8
    # Simulate a partial shard left by an executor that was lost mid-write.
    (tmp_path / "token files" / "shards" / "unfinished.tokens").write_bytes(b"\x01\x02")

    ids = reference_token_ids(texts, end_id)
    expected = list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))
    assert rows(read_token_files(spark, output_dir)) == expected
    shard_rows = rows(
        read_token_files(
            spark, output_dir, F.expr("99 between first_doc_id and last_doc_id")
        )
    )
    assert expected[99] in shard_rows and len(shard_rows) < 30
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, end_id)


def test_writes_duplicate_rows_and_skips_null_ids(spark, tmp_path):
    docs_df = create_local_dataframe(
        spark, [(7, "a"), (None, "b"), (7, "a"), (-1, None)], "doc_id int, text string"
    )
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2)
    (ids,) = reference_token_ids(["a"], 2)
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (-1, 0, [2]),
        (7, 1, ids),
        (7, 3, ids),
    ]


def test_index_contains_checksum_per_document(spark, tmp_path):
    docs = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    index_df = packed_token_index(spark, write_corpus(spark, tmp_path, documents=docs))
    assert rows(index_df, "doc_id", "n_tokens", "ids_crc32") == [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in enumerate(reference_token_ids(EDGE_CASE_TEXTS, 2))
    ]
