import io
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedweir.llm.bit_packing import pack, unpack, min_bit_width
from feedweir.llm.queries import END_ID
from feedweir.llm.shard_file import ShardReader, ShardWriter
from feedweir.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from feedweir.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

# Synthetic fragments that a byte-level tokenizer splits differently depending on the surrounding text.
FRAGMENTS = [
    *"ab .,'sZ7é!🌧\n\t\r\x00\x1c\x85\xa0 　à×中",
    "'ll",
    "  ",
    " the",
    "...",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("name", "remembered"),
    [("byte_bpe_50k", 10**6), ("byte_bpe_50k", 50), ("word_bpe_49k", 50)],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, remembered):
    monkeypatch.setattr("feedweir.llm.tokenizer.REMEMBERED_BYTES", remembered)
    tokenizer = Tokenizer.from_file(tokenizer_path(f"{name}.json"))
    rng = random.Random(1)
    encoder = Encoder(tokenizer)
    for max_fragments in (0, 30, 30, 3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(1500)
        ]
        token_ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:], END_ID)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
            for text in texts
        ]
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize("added", [[], ["ab"]])
def test_encoder_matches_reference_across_word_lengths_and_alphabets(
    tokenizer_file, added
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_tokens(added)
    # Cover words that differ only by suffix, and every two-byte UTF-8 character inside a word.
    texts = [
        f"x {letter * size}{suffix} y"
        for letter in "aéя"
        for size in range(70)
        for suffix in ("", "b", "\x00", "1")
    ]
    texts += [
        f"the t{chr(code_point)}he {chr(code_point)}" for code_point in range(0x800)
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    encoder = Encoder(tokenizer)
    for _ in range(3):
        token_ids, lengths = encoder.encode(pa.array(texts), END_ID)
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_encoder_caches_new_words_after_cache_fills_up(monkeypatch, tokenizer_file):
    monkeypatch.setattr("feedweir.llm.tokenizer.REMEMBERED_BYTES", 8000)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer_spy = Mock(
        wraps=tokenizer,
        normalizer=None,
        model=tokenizer.model,
        pre_tokenizer=tokenizer.pre_tokenizer,
    )
    encoder = Encoder(tokenizer_spy)
    new_texts = pa.array(["another1 vocabulary2 with_a_word_of_many_bytes3"])
    for start in range(0, 2000, 100):
        encoder.encode(
            pa.array([" ".join(f"w{i}" for i in range(start, start + 100))]), END_ID
        )
    encoder.encode(new_texts, END_ID)
    calls_before = tokenizer_spy.encode_batch_fast.call_count
    token_ids, _ = encoder.encode(new_texts, END_ID)
    assert tokenizer_spy.encode_batch_fast.call_count == calls_before > 0
    assert token_ids.tolist() == [
        *tokenizer.encode(new_texts[0].as_py(), add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_expected_layout_and_round_trips(width):
    for count in (0, 1, 7, 8, 9, 101):
        values = np.random.default_rng(count).integers(0, 2**width, count, np.uint32)
        values[:1] = 2**width - 1
        expected_bits = sum(
            int(value) << index * width for index, value in enumerate(values)
        )
        assert pack(values, width) == expected_bits.to_bytes(
            -(-count * width // 8), "little"
        )
        assert unpack(pack(values, width), width, count).tolist() == values.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [min_bit_width(max_id) for max_id in (0, 1, 2, 31_999, 65_535, 65_536)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("width", [3, 15, 16, 17])
def test_range_reads_fetch_only_required_bytes(width):
    class ByteCountingStream(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    rng = np.random.default_rng(width)
    stream = ByteCountingStream()
    lengths = rng.integers(1, 90, 200)
    token_ids = rng.integers(0, 2**width, lengths.sum(), np.uint32)
    writer = ShardWriter(stream, width, block_ids=100)
    writer.add(np.arange(200) * 3, token_ids, lengths)
    writer.finish()
    reader = ShardReader(stream)
    for start in rng.integers(0, len(token_ids) - 150, 100).tolist():
        stream.bytes_read = 0
        assert (
            reader.ids(start, start + 150).tolist()
            == token_ids[start : start + 150].tolist()
        )
        assert stream.bytes_read <= 160 * width / 8 + 6
    assert (
        reader.document(3).tolist()
        == token_ids[lengths[0] : lengths[:2].sum()].tolist()
    )
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize(("end_id", "width"), [(END_ID, 16), (70_000, 17)])
def test_shards_round_trip_documents_in_id_order(
    spark, documents, tokenizer_file, ids_of, tmp_path, end_id, width
):
    rng = random.Random(2)
    output_dir = tmp_path / "odd name [1]"
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(rng, 40)) for i in rng.sample(range(500), 60)),
    ]
    write_token_shards(
        documents(rows),
        str(output_dir),
        tokenizer_file,
        end_id,
        shards=4,
        block_ids=300,
    )
    # Simulate a partial file left behind by an executor lost mid-write.
    (output_dir / "shards" / "lost.tokens").write_bytes(b"half a file")

    expected, start = [], 0
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        token_ids = np.array([*ids_of(text)[:-1], end_id], "<u4")
        expected.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    assert_rows_equal(read_token_shards(spark, str(output_dir)), expected)
    shards = read_manifest(spark, str(output_dir)).collect()
    with (output_dir / "shards" / shards[0].file).open("rb") as stream:
        assert len(shards) == 4 and ShardReader(stream).width == width


def test_empty_input_writes_no_shards(spark, documents, tokenizer_file, tmp_path):
    assert write_token_shards(
        documents([]), str(tmp_path / "none"), tokenizer_file, END_ID
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path / "none")).isEmpty()
