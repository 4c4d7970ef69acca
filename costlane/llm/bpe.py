"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

An encoding without its last token is the encoding of the text without that token. So the last token of every prefix
determines all encodings, and words with a common prefix share that work. Each task puts the distinct words of its
texts into a trie and carries last tokens down it, depth first. Nothing is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from costlane.llm import arrays
from costlane.llm.frames import with_derived_columns

# Byte-level symbols all lie below this code point. A word's last symbol is moved up by it, to tell it from the rest.
_WORD_END_OFFSET = 0x200

# The byte-level alphabet shows these bytes as themselves, and all others, in order, from U+0100 on.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_SYMBOL = [
    byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte)
    for byte in range(256)
]

# Regex engines agree on visible Latin-1. Beyond it their Unicode versions differ, so the slower library decides.
_PLAIN_CHUNK_PATTERN = r"\A[\x21-\x7E\xA1-\xFF]+\z"

_TEXT_BYTES_PER_BATCH = 32 * 2**20
_WORDS_PER_BATCH = 2**13
_STEP_CACHE_SIZE = 2**17
_ROWS_PER_DECODE = 256


class Vocabulary:
    """The tokens, merges and splitting rules of a tokenizer file in the JSON format of the tokenizers library.

    It must be a byte-level BPE with an end-of-word suffix and no decoder, whose splitting drops white space.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or settings["decoder"]
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        ):
            raise ValueError("not a byte-level BPE with word ends")

        def symbols(token: str) -> str:
            return (
                _with_word_end(token.removesuffix(suffix))
                if token.endswith(suffix)
                else token
            )

        self.definition = definition
        self.word_pattern = steps[0]["pattern"]["Regex"]
        no_model = {"added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}
        self.text_rules = json.dumps(
            {**settings, **no_model, "pre_tokenizer": steps[0]}
        )
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        spellings = {
            number: token
            for token, number in (model["vocab"] | self.special_ids).items()
        }
        self._spellings = pa.array(
            map(spellings.get, range(max(spellings) + 2)), pa.string()
        )
        self.ids = {symbols(token): number for token, number in model["vocab"].items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [(symbols(left), symbols(right)) for left, right in pairs]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"))

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        ids, bounds = arrays.flatten_lists(token_ids)
        numbers = ids.fill_null(-1).to_numpy()
        unknown = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(numbers < 0, unknown, np.minimum(numbers, unknown))
        )
        left_out = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), bounds
        )
        return pc.binary_join(
            arrays.to_list_array(tokens.drop_null(), bounds - left_out), " "
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each whole ``text``, as the tokenizers library gives them without added tokens.

    A null text is empty and has no tokens. Special tokens that a text spells out get their ids. Each row is
    encoded by itself, whatever its id.
    """
    return docs.withColumn(
        "token_ids", _encode_column(docs, vocabulary, "array<int>", lambda ids, _: ids)
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` text of ``token_ids``: their spellings joined by spaces, as a file without a decoder has it.

    A null list is empty, and null or unknown ids are left out.
    """
    definition = rows.sparkSession.sparkContext.broadcast(vocabulary.definition)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Vocabulary(definition.value)
        for ids in batches:
            for first in range(0, len(ids), _ROWS_PER_DECODE):
                yield own.decode(ids[first : first + _ROWS_PER_DECODE])

    return rows.withColumn("decoded", decode_ids("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """:func:`encode` and then :func:`decode`, in one Python process per task rather than two."""

    def with_decoded(ids: pa.ListArray, own: Vocabulary) -> pa.Array:
        return arrays.to_struct_array(token_ids=ids, decoded=own.decode(ids))

    both = _encode_column(
        docs, vocabulary, "token_ids array<int>, decoded string", with_decoded
    )
    return with_derived_columns(
        docs,
        both,
        lambda result: {name: result[name] for name in ("token_ids", "decoded")},
    )


def _encode_column(
    docs: DataFrame,
    vocabulary: Vocabulary,
    result_type: str,
    finish: Callable[[pa.ListArray, Vocabulary], pa.Array],
) -> Column:
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    @arrow_udf(result_type)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Vocabulary(definition.value)
        encoder = TextEncoder(own)
        for texts in batches:
            for part in arrays.iter_batch_slices(texts, _TEXT_BYTES_PER_BATCH):
                yield from (finish(ids, own) for ids in encoder.encode(texts[part]))

    # Unmarked, the call would be copied into every expression that reads its result.
    return encode_texts.asNondeterministic()("text")


class MergeRules:
    """What a vocabulary's merges say about the tokens that can end a prefix, and about those that can be neighbours."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        # The rank and the two parts of each token that merging can really arrive at.
        self._origins = {
            token: (-1, "", "") for token in vocabulary.ids if len(token) == 1
        }
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self.stay_apart(left, right, rank)
            ):
                self._origins.setdefault(left + right, (rank, left, right))
        self._beginnings = {
            token[:end] for token in self._origins for end in range(len(token) + 1)
        }

    def tokens_ending(self, path: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of a path that may still grow into a token, and the tokens that the path ends in."""
        ends = [
            path[start:]
            for start in range(len(path) + 1)
            if path[start:] in self._beginnings
        ]
        return ends[0], tuple(end for end in ends if end in self._origins)

    def stay_apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge ranked before ``until`` reaches across two neighbouring tokens while they are formed.

        Their merges are undone, the latest first, and the two parts at the seam are looked up each time.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                right, until = right_start, right_rank + 1
            else:
                return True
        return False


class WordEncoder:
    """Encodes words of byte-level symbols by walking their trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = vocabulary.ids
        merges = MergeRules(vocabulary)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(merges.stay_apart)
        self._ending_in = lru_cache(_STEP_CACHE_SIZE)(merges.tokens_ending)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each of some distinct words, whose last symbols are marked as word ends."""
        # The last token of each prefix of the path to the current node, by the prefix's length.
        last_tokens, encoded = [""], {}
        stack = [(0, "", symbol, child) for symbol, child in _build_trie(words).items()]
        while stack:
            depth, tail, edge, node = stack.pop()
            del last_tokens[depth + 1 :]
            is_leaf = isinstance(node, str)
            for symbol in node[depth:] if is_leaf else edge:
                tail, candidates = self._ending_in(tail + symbol)
                for token in candidates:
                    before = last_tokens[-len(token)]
                    if not before or self._may_follow(before, token):
                        last_tokens.append(token)
                        break
                else:
                    raise ValueError(
                        f"the vocabulary has no token for symbol {ord(symbol) % _WORD_END_OFFSET}"
                    )
            if is_leaf:
                encoded[node] = self._traced_back(last_tokens)
            else:
                stack += [
                    (depth + 1, tail, symbol, child) for symbol, child in node.items()
                ]
        return encoded

    def _traced_back(self, last_tokens: list[str]) -> list[int]:
        ids, length = [], len(last_tokens) - 1
        while length:
            ids.append(self._ids[last_tokens[length]])
            length -= len(last_tokens[length])
        return ids[::-1]


class TextEncoder:
    """Encodes batches of texts. Each distinct chunk, a run between white space, is split into words only once."""

    def __init__(self, vocabulary: Vocabulary):
        rules = Tokenizer.from_str(vocabulary.text_rules)
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self._pre_tokenize = rules.pre_tokenizer.pre_tokenize_str
        self._word_or_space = regex.compile(f" |{vocabulary.word_pattern}")
        self._fixed_ids = {
            " ": [],
            **{token: [number] for token, number in vocabulary.special_ids.items()},
        }
        self._fixed = regex.compile(r"(\L<tokens>)", tokens=list(self._fixed_ids))
        self._word_encoder = WordEncoder(vocabulary)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, for a few texts at a time."""
        portions, text_bounds = [], []
        for part in arrays.iter_batch_slices(texts, _TEXT_BYTES_PER_BATCH // 16):
            chunks, bounds = arrays.flatten_lists(
                pc.ascii_split_whitespace(texts[part].cast(pa.string()))
            )
            portions.append(chunks.dictionary_encode())
            text_bounds.append(bounds)
        portions = pa.chunked_array(portions).unify_dictionaries().chunks
        chunk_ids = self._chunk_ids(portions[0].dictionary)
        for chunks, bounds in zip(portions, text_bounds):
            pa.default_memory_pool().release_unused()
            yield _concat_lists(chunk_ids.take(chunks.indices), bounds)

    def _chunk_ids(self, chunks: pa.StringArray) -> pa.ListArray:
        words, bounds = arrays.flatten_lists(_convert_in_batches(chunks, self._words))
        distinct = words.unique().sort()
        return _concat_lists(
            _convert_in_batches(distinct, self._ids).take(pc.index_in(words, distinct)),
            bounds,
        )

    def _words(self, chunks: pa.StringArray) -> pa.ListArray:
        """The normalised words and the special tokens of each chunk. Plain chunks are split in one go."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
        for token in self._fixed_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, token))
        spaced = self._normalize(" ".join([*chunks.filter(is_plain).to_pylist(), ""]))
        found = pa.array(self._word_or_space.findall(spaced), pa.string())
        plain = arrays.to_list_array(
            found, np.append(0, np.flatnonzero(pc.equal(found, " ")) + 1)
        )
        others = pa.array(
            map(self._words_by_library, chunks.filter(pc.invert(is_plain)).to_pylist()),
            plain.type,
        )
        return pa.concat_arrays([others, plain]).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _words_by_library(self, chunk: str) -> list[str]:
        words = []
        for piece in self._fixed.split(chunk):
            is_fixed = piece in self._fixed_ids
            words += (
                [piece]
                if is_fixed
                else [word for word, _ in self._pre_tokenize(self._normalize(piece))]
            )
        return words

    def _ids(self, distinct: pa.StringArray) -> pa.ListArray:
        words = distinct.to_pylist()
        symbols = [
            _with_word_end(word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL))
            for word in words
        ]
        encoded = map(self._word_encoder.encode(symbols).get, symbols)
        return pa.array(
            list(map(self._fixed_ids.get, words, encoded)), pa.list_(pa.int32())
        )


def _convert_in_batches(
    values: pa.Array, convert: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Convert a few thousand values at a time, so that only so many are ever Python objects."""
    pa.default_memory_pool().release_unused()
    firsts = range(0, len(values) or 1, _WORDS_PER_BATCH)
    return pa.concat_arrays(
        [convert(values[first : first + _WORDS_PER_BATCH]) for first in firsts]
    )


def _concat_lists(id_lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """The lists between each two bounds, made into one."""
    ids, list_bounds = arrays.flatten_lists(id_lists)
    return arrays.to_list_array(ids, list_bounds[bounds])


def _build_trie(words: Iterable[str]) -> dict:
    """Nested dictionaries by symbol. A word is a leaf where it parts from all others, so long ones take no nodes."""
    root: dict = {}
    for word in words:
        node = root
        for depth, symbol in enumerate(word, 1):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, str):
                node[symbol] = child = {child[depth]: child}
            node = child
    return root


def _with_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_OFFSET)
