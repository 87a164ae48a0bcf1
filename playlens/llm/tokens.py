"""Token ids of whole texts from a tokenizer file, word by word.

The ids come from the `tokenizers` library.  Its pre-tokenizers never join what
stands on both sides of certain places, so a text can be cut there and each piece
encoded by itself.  A worker remembers the ids of the pieces it has seen, which
spares most of the work.  Tokenizers whose cuts are not known here encode whole
texts.  The string of a special token inside a text becomes its id.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

# Letters whose runs the pre-tokenizers keep whole: ASCII and accented Latin ones.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_RUN = rf"[{_LETTERS}]++(?![^\x00-\x7f{_LETTERS}])"
_SPACE = r" \t-\r"
# Byte-level BPE attaches a single space to the word after it and keeps other white space.
_WITH_SPACES = re.compile(rf" ?{_RUN}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WITHOUT_SPACES = re.compile(rf"{_RUN}|[^{_SPACE}]+")
# White space beyond the one above can join with it, so such texts are encoded whole.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# Pieces that a worker remembers before it starts anew; bounds its memory.
REMEMBERED = 1_000_000
# Longer pieces, such as whole texts and paragraphs without spaces, rarely come again and are not remembered.
LONGEST_REMEMBERED = 64


def _cuts(settings: dict) -> re.Pattern | None:
    before = settings.get("pre_tokenizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
        return None if settings.get("normalizer") else _WITH_SPACES
    first = (before.get("pretokenizers") or [{}])[0]
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert"):
        return _WITHOUT_SPACES
    return None


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cuts = _cuts(json.loads(self.tokenizer.to_str()))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(each.ids, dtype="<u4").tobytes() for each in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        if self.cuts is None:
            return self._encode([text or "" for text in texts])
        whole = self.cuts is _WITH_SPACES
        pieces = [
            [text] if whole and not text.isascii() and _OTHER_SPACE.search(text) else self.cuts.findall(text)
            for text in (text or "" for text in texts)
        ]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        found = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return found


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's own encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, which every worker can read."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of tokenizer files, or pass a path")
    return os.path.join(folder, name)
