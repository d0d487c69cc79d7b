"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np

#: Id that ends each document.
END_ID = 1

#: Word patterns of the vocabulary files that can be split here: letters, numbers and white space stand for L, N and S.
BYTE_LEVEL_WORDS = "'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
WORD_END_WORDS = "'s|'t|'re|'ve|'m|'ll|'d|[L]+|[N]|[^SLN]+"

#: How a vocabulary file writes the second pattern.
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Characters that never combine, whose class is the same in every Unicode version and whose small letter is one of them.
_LATIN = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028)) if c >= 0x2010 or max(chr(c).lower()) < "\u0250"]
_BEYOND_LATIN = re.compile("[^" + re.escape("".join(_LATIN)) + "]")

#: Vocabulary files write printable bytes as themselves and the others, in order, as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Words whose ids are kept at a time.
KNOWN_WORDS = 1 << 19
SPACE_CHARACTER = chr(BYTE_CHARACTERS[32])


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class KnownWords(dict):
    """Ids of single words as bytes; a word not seen yet is encoded when it is asked for.

    When half of ``KNOWN_WORDS`` are in, they become the older half, from
    which words that are asked for again come back.
    """

    def __init__(self, model):
        super().__init__()
        self.model, self.older = model, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isascii() and word.isprintable():
                written = word.replace(" ", SPACE_CHARACTER)
            else:
                written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(written)])
        if len(self) >= KNOWN_WORDS // 2:
            self.older = dict(self)
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=4)
def _known_words(path: str) -> KnownWords:
    return KnownWords(_tokenizer(path).model)


@lru_cache(maxsize=4)
def _splitter(path: str) -> tuple | None:
    """How to split a Latin text into the words that the vocabulary encodes one by one, if that is known; else nothing."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split, normal = parts["pre_tokenizer"] or {}, parts["normalizer"]
    steps = split.get("pretokenizers", [])
    if normal is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        pattern, lower = BYTE_LEVEL_WORDS, False
    elif (
        [step["type"] for step in (normal or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_END_SPLIT}
        and not steps[1]["use_regex"]
    ):
        pattern, lower = WORD_END_WORDS, True
    else:
        return None
    letters, numbers = ("".join(c for c in _LATIN if category(c)[0] == kind) for kind in "LN")
    classes = {"L": letters, "N": numbers, "S": "\t-\r \x85\xa0"}
    return re.compile(re.sub("[LNS]", lambda found: classes[found[0]], pattern)), lower


def token_ids(column, path: str, group_bytes: int = 1 << 20) -> Iterator:
    """Ids of every text of an Arrow column with ``END_ID`` after them, as unsigned 32-bit arrays.

    Strings of special tokens inside a text count as ordinary text.  A null
    counts as an empty text.  A word has the same ids wherever it stands, so
    Latin texts are split here and each word is encoded once; that is several
    times as fast.  Other texts are encoded whole, about ``group_bytes`` at a
    time.
    """
    from tracklake.llm.words import text_groups

    tokenizer, splitter = _tokenizer(path), _splitter(path)
    known, end = _known_words(path), np.array([END_ID], "<u4").tobytes()
    for start, stop, _, _ in text_groups(column, group_bytes):
        for text in column.slice(start, stop - start).to_pylist():
            text = text or ""
            if splitter and not _BEYOND_LATIN.search(text):
                words, lower = splitter
                found = words.findall(text.lower() if lower else text)
                yield np.frombuffer(b"".join([*map(known.__getitem__, found), end]), "<u4")
            else:
                yield np.array([*tokenizer.encode(text, add_special_tokens=False).ids, END_ID], "<u4")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
