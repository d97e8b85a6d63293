"""Tokenizers that remember the ids of each word they have seen.

Both vocabularies never join characters across the start of a word, so the ids of
a text are the ids of its words in order. Text repeats its words, and looking a word
up is several times cheaper than encoding it. Texts to which the rule does not apply
(special strings, runs of spaces) are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

# Words remembered in one Python worker: about 100 MB.
MEMORY_WORDS = 2**19
# How byte-level vocabularies of this kind split a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Memory(dict):
    """Values of ``compute`` by word; starts anew when it holds MEMORY_WORDS words.

    A Python worker serves one stage after another. It keeps one memory at a time: the
    first new word of another one empties it.
    """

    in_use: dict | None = None

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        if Memory.in_use is not self:
            if Memory.in_use is not None:
                Memory.in_use.clear()
            Memory.in_use = self
        if len(self) >= MEMORY_WORDS:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR of this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids by a byte-level BPE vocabulary in a tokenizers .json file, as little-endian 32-bit bytes.

    The ids are those of the tokenizers library without added special tokens. A
    special string inside a text becomes its one special id, as it does there.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_of_character()
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        plain = self.encoding.encode_ordinary
        self.after_space = Memory(lambda word: array("I", plain(" " + word)).tobytes())

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        first, *words = text.split(" ")
        if "" in words or any(w[0].isspace() for w in words):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.after_space.__getitem__, words))


class PieceCounter:
    """Token counts by a sentencepiece .model file, without begin and end tokens."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Words can be counted one by one if the space mark only leads pieces and spaces stay as they are.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self.model.encode(" a  b ", out_type=str)[-1] == "▁"
        self.of_word = Memory(lambda word: len(self.model.encode(word)))

    def __call__(self, text: str) -> int:
        words = text.split(" ")
        if not self.by_word or "" in words or "▁" in text:
            return len(self.model.encode(text))
        return sum(map(self.of_word.__getitem__, words))


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)
