import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from trackmill.llm import tokenizer as module
from trackmill.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from trackmill.llm.tokenizer import Encoder, Tokenizer, resolve_tokenizer_path

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0   \u3000\u0301aZ9'!éΣİß日あ😀",
    *(
        "  ",
        "'s",
        "'ll",
        "word",
        " Word",
        " ǅʰ",
        ".",
        ",",
        "$",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))


def encode_to_lists(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for start, stop in zip(bounds, bounds[1:], strict=False)
    ]


def reference_encode(hf_tokenizer, texts):
    return [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, FILE_TOKENIZER])
@pytest.mark.parametrize("as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, as_text, monkeypatch):
    monkeypatch.setattr(module, "_REMEMBERED_BYTES", 2_000)
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    hf_tokenizer.encode_special_tokens = as_text
    encoder = Encoder(
        Tokenizer.from_file(
            resolve_tokenizer_path(name), 2, special_tokens_as_text=as_text
        )
    )
    assert encoder._cuts_words

    @settings(max_examples=200, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == reference_encode(hf_tokenizer, texts)

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(FILE_TOKENIZER))
    )
    hf_tokenizer.normalizer = tokenizers.normalizers.Prepend("^")
    texts = ["two words", "", "and three more"]
    assert encode_to_lists(
        Encoder(Tokenizer(hf_tokenizer.to_str(), 2)), texts
    ) == reference_encode(hf_tokenizer, texts)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
