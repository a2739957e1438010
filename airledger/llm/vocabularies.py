"""Tokenisation of Arrow batches with public vocabularies. Token ids are little-endian unsigned 32-bit integers.

Vocabulary files are read on the driver and serialised with the job, so executors don't need a local copy.
"""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from airledger.llm.arrays import counts_to_offsets
from airledger.llm.texts import binary_array, split_words

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 1_000_000
# Tokenisation cost scales with the number of distinct words, so it uses larger slices than other kernels.
ENCODING_SLICE_BYTES = 6 << 20

# Pre-tokenisation regex, applied before the BPE merges of a rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PROBE = "The  cat's HAT,\n\tcafé é!? x1.5 a.b:c#d 日本 <|endoftext|> <|ENDOFTEXT|> "
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))

Encoder = Callable[[str], list[int]]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` (.json), ``sentencepiece`` (.model) or rank (.tiktoken) file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file by its full path, or by its name in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        if self.suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        if self.suffix == ".tiktoken":
            encoding = tiktoken.Encoding(
                "",
                pat_str=RANK_FILE_PATTERN,
                mergeable_ranks=self._ranks(),
                special_tokens={},
            )
            # Add a prefix space, as sentencepiece does, so the first word is tokenised like any other.
            return lambda text: encoding.encode_ordinary(" " + text)
        return _make_pipeline_encoder(Tokenizer.from_buffer(self.content))

    def fallback_ids(self) -> list[int]:
        """Return the ids of byte-fallback tokens, which represent raw bytes rather than whole characters."""
        if self.suffix == ".model":
            vocab = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return [
                token_id for token_id in range(len(vocab)) if vocab.is_byte(token_id)
            ]
        if self.suffix == ".tiktoken":
            return [
                token_id
                for token, token_id in self._ranks().items()
                if token.decode(errors="ignore").encode() != token
            ]
        vocab = Tokenizer.from_buffer(self.content).get_vocab()
        return [
            token_id for token, token_id in vocab.items() if token.startswith("<0x")
        ]

    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }


class WordCache:
    """Caches token ids per word. The cache is cleared when it exceeds `CACHED_WORDS` entries."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word in an array of distinct words."""
        words = words.cast(pa.string())
        indices = (
            pc.index_in(words, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = np.arange(len(cache_misses)) + len(self._words)
        ids = pa.concat_arrays([self._ids, _encode_batch(self._encoder, cache_misses)])
        cache_size = len(ids) if len(ids) <= CACHED_WORDS else 0
        self._words, self._ids = (
            pa.concat_arrays([self._words, cache_misses])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(indices)


def make_text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build a batch encoder whose token ids exactly match the tokenizer's.

    If the tokenizer drops whitespace, ignores case and splits letters from punctuation, encoding word by word
    gives the same ids and is several times faster with a cache. Other tokenizers encode the full, unmodified text.
    """
    encoder = vocabulary.encoder()
    cache = WordCache(encoder)

    def encode_full_text(texts: pa.Array) -> pa.BinaryArray:
        return _encode_batch(encoder, texts)

    def encode_by_word(texts: pa.Array) -> pa.BinaryArray:
        words = split_words(texts)
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words.vocabulary), r"([a-z])([!#$%&*,.:;?])", r"\1 \2"
        )
        # Special tokens are bracketed and case-sensitive, so skip normalisation for them.
        pretokens = split_words(
            pc.if_else(
                pc.match_substring_regex(words.vocabulary, r"[<\[]"),
                words.vocabulary,
                normalized,
            )
        )
        return words.join(pretokens.join(cache.encode(pretokens.vocabulary)))

    probe = pa.array([_PROBE])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_full_text(probe)
        else encode_full_text
    )


def unpack_token_ids(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets of a freshly encoded (unsliced) array."""
    offsets = counts_to_offsets(
        pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
    )
    return np.frombuffer(encoded.buffers()[2], ID_TYPE, offsets[-1]), offsets


def _make_pipeline_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder with a fast path that passes plain Latin words directly to the tokenizer's model.

    Normalisation and pre-tokenisation cost more than the merges. To skip them safely, the tokenizer is probed
    for each letter's normalised form and for whether it leaves a run of letters unsplit.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    letters = "".join(
        letter for letter in _LATIN_LETTERS if len(pre_tokenize(letter)) <= 1
    )
    translation_table = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in letters
    }
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    use_fast_path = (
        pre_tokenize(letters) == [letters.translate(translation_table)]
        and not has_added_words
    )
    is_latin_word = re.compile(f"[{letters}]+").fullmatch
    tokenize_word = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if use_fast_path and is_latin_word(text):
            return [
                token.id for token in tokenize_word(text.translate(translation_table))
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def _encode_batch(encoder: Encoder, texts: pa.Array) -> pa.BinaryArray:
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids += encoder(text)
        offsets.append(len(ids))
    return binary_array(np.array(offsets) * ID_TYPE.itemsize, np.array(ids, ID_TYPE))
