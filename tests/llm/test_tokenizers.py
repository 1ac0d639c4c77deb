"""Tests that token counts and SentencePiece IDs match the reference tokenizer libraries."""

from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer, pre_tokenizers

from daybook.llm.pieces import decode_pieces, encode_pieces, load_model
from daybook.llm.queries import resolve_tokenizer_path
from daybook.llm.token_counts import BytePairCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column,
    create_docs_df,
    generate_prose,
)


def generate_varied_texts() -> list[str | None]:
    rng = Random(1)
    fragments = [
        *"  \n\t\r.,!?'-=_0123aAeEsSté́ ß中😀",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "    ",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    unicode_texts = [
        "".join(
            chr(rng.randrange(1, 0xD800)) + rng.choice(["", "a ", "."])
            for _ in range(2000)
        )
    ]
    long_word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000))
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *unicode_texts,
        long_word,
        *(generate_prose(rng, 500, name) for name in SYLLABLES),
    ]


TEXTS = generate_varied_texts()
NON_NULL_TEXTS = [text or "" for text in TEXTS]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_hugging_face_tokenizers(spark, name):
    encodings = Tokenizer.from_file(str(resolve_tokenizer_path(name))).encode_batch(
        NON_NULL_TEXTS, add_special_tokens=False
    )
    counts = (
        count_tokens(create_docs_df(spark, TEXTS), resolve_tokenizer_path(name))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    assert counts["n_tokens"].to_pylist() == [
        len(encoding.ids) for encoding in encodings
    ]
    assert counts["n_bytes"].to_pylist() == [
        len(text.encode()) for text in NON_NULL_TEXTS
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, piece_model):
    encoded_df = encode_pieces(create_docs_df(spark, [*TEXTS, "a▁b"]), piece_model)
    result = decode_pieces(encoded_df, piece_model).toArrow().sort_by("doc_id")
    assert result["token_ids"].to_pylist() == SentencePieceProcessor(
        str(piece_model)
    ).encode([*NON_NULL_TEXTS, "a▁b"])
    assert result["text"].to_pylist() == [*NON_NULL_TEXTS, "a b"]
    assert result["round_trip"].to_pylist() == [True] * len(TEXTS) + [False]


def test_encoding_concatenated_random_pieces_matches_sentencepiece(piece_model):
    rng = Random(2)
    processor = SentencePieceProcessor(str(piece_model))
    texts = [
        "".join(processor.id_to_piece(rng.randrange(259, 32_000)) for _ in range(12))
        for _ in range(3000)
    ]
    texts += [text.replace("▁", "") for text in texts]
    encode, _ = load_model(piece_model)
    assert encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, piece_model
):
    rng = Random(3)
    edge_case_ids = [0, 1, 2, 3, 35, 259, 28705, 198, 172, 229, 133]
    valid_sequences = [
        rng.choices(edge_case_ids + rng.sample(range(32_000), 8), k=rng.randrange(8))
        for _ in range(1000)
    ]
    invalid_sequences = [None, [5, None], [32_000], [-1]]
    df = spark.createDataFrame(
        enumerate(valid_sequences + invalid_sequences),
        "doc_id int, token_ids array<int>",
    )
    processor = SentencePieceProcessor(str(piece_model))
    assert (
        column(decode_pieces(df, piece_model), "text")
        == [processor.decode(ids) or "" for ids in valid_sequences] + [None] * 4
    )


def test_rejects_unsupported_models(tmp_path, word_tokenizer, piece_model):
    no_split_tokenizer = Tokenizer.from_file(str(word_tokenizer))
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    no_split_tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="splits between words"):
        BytePairCounter(tmp_path / "unsplit.json")

    word_model = ModelProto.FromString(piece_model.read_bytes())
    word_model.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "words.model").write_bytes(word_model.SerializeToString())
    with pytest.raises(ValueError, match="not a plain BPE or unigram model"):
        load_model(tmp_path / "words.model")


def test_unigram_segmentation_matches_sentencepiece(tmp_path, piece_model):
    # Use synthetic integer scores, which sum without rounding error and often produce ties.
    rng = Random(4)
    model = ModelProto.FromString(piece_model.read_bytes())
    path = tmp_path / "unigram.model"
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(1, 6)
    path.write_bytes(model.SerializeToString())

    encode, decode = load_model(path)
    ids = encode(pa.array(NON_NULL_TEXTS))
    assert ids.to_pylist() == SentencePieceProcessor(str(path)).encode(NON_NULL_TEXTS)
    assert decode(ids).to_pylist() == NON_NULL_TEXTS
