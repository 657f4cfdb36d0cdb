"""Token ids against the tokenizers' own libraries, and packed sequences against their rules."""

import os
import random
import zlib

import numpy as np
import pytest

from trackfold.llm import packing, pieces

SCHEMA = "doc_id bigint, text string, length string, offset string"
FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    """Made-up texts of words, blanks, other white space and rare characters in any order."""
    rng = random.Random(4)
    parts = ["the", "ing", "Été", "ß", "中文", "🙂", " ", " ", "\x00", "'s", "don't", "12", "#!", "\n", "\t", " ", " ", " ", "  ", "<0x41>", "<|endoftext|>", "́"]
    return ["", " ", "a" * 3000, *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500))]


def test_packing_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = packing.Encoder(FOLDER)
    for text, expected in zip(texts(), library.encode_batch(texts(), add_special_tokens=False)):
        assert np.frombuffer(encode(text), "<u4").tolist() == expected.ids, text


def test_piece_encoder_equals_sentencepiece():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, encode = SentencePieceProcessor(model_file=file), pieces.TextEncoder(pieces.load(file))
    for text in texts():
        ids = encode(text)
        assert ids.tolist() == library.encode(text), text
        assert encode.model.decode(ids) == text


def unigram_file(path, **rules):
    """Write a Unigram model of made-up pieces and scores."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    rng = random.Random(9)
    words = ["the", "ing", "Été", "ß", "中文", "don't", "▁the", "▁thing", "12", "#!", "aaaa"]
    parts = sorted({w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)} - set("ghé#"))
    model = pb.ModelProto()
    model.pieces.add(piece="<unk>", score=0, type=2)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=6)
    for part in parts:
        model.pieces.add(piece=part, score=-rng.uniform(2, 6) - len(part), type=1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.pad_id = 0, -1, -1, -1
    for name, value in {"name": "identity", "add_dummy_prefix": True, "remove_extra_whitespaces": False, "escape_whitespaces": True, **rules}.items():
        setattr(model.normalizer_spec, name, value)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_best_sum_of_scores_equals_sentencepiece(tmp_path):
    from sentencepiece import SentencePieceProcessor

    file = unigram_file(tmp_path / "made-up.model")
    library, encode = SentencePieceProcessor(model_file=file), pieces.TextEncoder(pieces.load(file))
    for text in texts():
        ids = encode(text)
        assert ids.tolist() == library.encode(text), text
        assert encode.model.decode(ids) == text
    with pytest.raises(ValueError, match="changes texts"):
        pieces.load(unigram_file(tmp_path / "other.model", remove_extra_whitespaces=True))


def test_encoded_rows(spark):
    rows = [(1, None, None, None), (2, "", None, None), (None, "a  b", None, None), (4, "x▁y", None, None), (4, "x▁y", None, None)]
    got = sorted(((r.doc_id, r.n_ids, r.restored) for r in pieces.encoded(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(1, 0, True), (2, 0, True), (4, 2, False), (4, 2, False), (None, 3, True)]
    assert pieces.encoded(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("group", [40, 100_000])
def test_packed_sequences(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["word", "and", "Straße"], k=rng.choice((3, 40, 100, 250)))), None, None) for i in range(150)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "long " * 9000, None, None)]
    got = packing.packed(packing.pieces(spark.createDataFrame(rows, SCHEMA), with_ids=True)).collect()
    encode = packing.Encoder(FOLDER)
    for doc_id, text, *_ in rows:
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = [*np.frombuffer(encode(text or ""), "<u4").tolist(), 0]
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and (len(own) == 1 or len(ids) > 2048)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    least = -(-sum(r.length for r in got) // 2048)
    assert len(sequences) <= least + (4 if group == 40 else 1)


def test_nothing_to_pack(spark):
    assert packing.packed(packing.pieces(spark.createDataFrame([], SCHEMA))).count() == 0
