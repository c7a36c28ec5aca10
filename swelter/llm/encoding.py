"""Token ids of whole texts, with each distinct word encoded once per worker.

A tokenizer with a byte-pair vocabulary first cuts a text into words and then
encodes each word by itself. Most words of a corpus repeat, so their ids are
kept and joined; only unseen words reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from struct import pack

import numpy as np

# Words kept per worker before it starts anew; bounds its memory.
KEPT_WORDS = 600_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A run of such letters is a word of its own if one of these, or nothing, follows.
BREAK = r"(?![^\s!-/:-@\[-`{-~])"
# Characters that Python counts as space and tokenizers do not.
ODD_SPACES = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes whole texts with one tokenizer file, as little-endian 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        steps = json.loads(self.tokenizer.to_str())
        self.lower = '"Lowercase"' in json.dumps(steps["normalizer"])
        # Either white space is dropped or it leads the word that follows it.
        if self.lower:
            self.cut = re.compile(rf"[{LETTERS}]++{BREAK}|\S+").findall
        else:
            self.cut = re.compile(rf" ?[{LETTERS}]++{BREAK}|\n(?=[{LETTERS}])|\s*\S+|\s+").findall
        self.plain = re.compile(rf" ?[{LETTERS}]+").fullmatch
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, words: Iterable[str]) -> None:
        other = []
        for word in words:
            if self.plain(word):
                spelled = word.lower() if self.lower else word
                if spelled.isascii():  # such letters stand for themselves
                    spelled = spelled.replace(" ", self.letters[32])
                else:
                    spelled = "".join([self.letters[b] for b in spelled.encode()])
                ids = [t.id for t in self.model.tokenize(spelled)]
                self.known[word] = pack(f"<{len(ids)}I", *ids)
            else:
                other.append(word)
        self.known.update(zip(other, self._whole(other), strict=True))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, with no special tokens added; those spelled out in it have their own ids."""
        if any(space in text for space in ODD_SPACES):
            return self._whole([text])[0]
        words = self.cut(text)
        known = self.known
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(known) > KEPT_WORDS:
                known.clear()
            self._learn({words[i] for i in missing})
            for i in missing:
                found[i] = known[words[i]]
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
