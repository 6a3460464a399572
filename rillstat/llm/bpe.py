"""Byte-level byte-pair encoding (BPE) and decoding that matches the ``tokenizers`` library."""

import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rillstat.llm.batches import (
    Parts,
    get_bytes_and_offsets,
    map_texts,
    sizes_to_offsets,
    broadcast_model,
)
from rillstat.llm.merges import MergeRules
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross these word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to byte values.

    Vocabulary files store printable bytes as themselves and the rest as consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_ok = (
        model["type"] == "BPE"
        and not spec["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    splitter_ok = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    added_tokens_ok = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in spec["added_tokens"]
    )
    if not (model_ok and splitter_ok and added_tokens_ok):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairTokenizer:
    """A tokenizer loaded from a ``tokenizer.json`` file, which only needs to exist on the submitting machine.

    Added tokens such as ``<|endoftext|>`` are recognised in the text but never inserted. The
    file's truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._rules = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._id_of_byte = np.array(
            [vocabulary[symbol] for symbol in byte_decoder], np.int32
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word_pattern = regex.compile(WORD_PATTERN)
        self._library_pattern = Split(Regex(WORD_PATTERN), "isolated")

        bytes_by_id = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if byte_decoder.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        # The last entry is an empty sentinel for all out-of-vocabulary ids.
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )

    def _split_carefully(self, text: str) -> list[str]:
        """Split text into added tokens and words, using the slower ``tokenizers`` regex engine for non-ASCII parts.

        Regex engines use different Unicode versions, so they disagree on which newer characters are letters.
        """
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(part)
            elif part.isascii():
                words += self._word_pattern.findall(part)
            else:
                words += [
                    word for word, _ in self._library_pattern.pre_tokenize_str(part)
                ]
        return words

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = Parts.at_spaces(texts)
        content = str(get_bytes_and_offsets(chunks.distinct)[0], "utf-8")
        added_tokens = [token for token in self._added if token in content]
        has_unassigned = any(
            unicodedata.category(char) == "Cn" for char in set(content)
        )
        words = chunks.split(
            self._split_carefully
            if added_tokens or has_unassigned
            else self._word_pattern.findall
        )
        data, offsets = get_bytes_and_offsets(words.distinct)
        ids = self._rules.apply(self._id_of_byte[data], offsets)
        if added_tokens:
            row_by_token = {
                token: len(ids) + index for index, token in enumerate(added_tokens)
            }
            added_ids = pa.array(
                [[self._added[token]] for token in added_tokens], ids.type
            )
            rows = [
                row_by_token.get(word, row) for row, word in enumerate(words.strings())
            ]
            ids = pa.concat_arrays([ids, added_ids]).take(rows)
        return chunks.concatenate(words.concatenate(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, offsets = get_bytes_and_offsets(tokens)
        bounds = offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:])],
            pa.string(),
        )


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document, without truncation or a shuffle.

    A null or empty text has no tokens. If a pair repeats within a word, the leftmost merges first.
    Null and duplicate document ids pass through, and empty input returns an empty result.
    """
    broadcast = broadcast_model(docs.sparkSession, tokenizer)
    return map_texts(
        docs, lambda texts: {"ids": broadcast.value.encode(texts)}, "ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode rows of ``doc_id, ids`` into ``doc_id, text``.

    A null list is treated as empty, null and unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    broadcast = broadcast_model(encoded_df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast.value.decode(ids)

    return encoded_df.select("doc_id", decode_ids("ids").alias("text"))


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Like ``encode``, but add the round-tripped ``decoded`` text in the same pass to show what a model will see."""
    broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast.value.encode(texts)
        return {"ids": ids, "decoded": broadcast.value.decode(ids)}

    return map_texts(docs, round_trip, "ids array<int>, decoded string")
