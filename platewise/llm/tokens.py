"""Encoding whole texts with a tokenizer whose words are independent of each other.

The tokenizers this module is for drop white space and encode runs of letters,
digits and marks on their own.  Each run is encoded once per worker and kept,
which is several times faster than encoding every text.  Any other tokenizer
encodes whole texts.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

# Word parts kept per worker process; beyond it the cache starts anew.
CACHED_PARTS = 1_000_000
# Latin letters beyond ASCII that Unicode normalisation leaves alone and whose
# lower case is one of them too; some capitals, like Ə, have theirs elsewhere.
_RANGE = range(0xC0, 0x250)
_LATIN = "".join(c for c in map(chr, _RANGE) if c.isalpha() and len(c.lower()) == 1 and ord(c.lower()) in _RANGE)
_OTHER = re.compile(f"[^\\t-\\r -~{_LATIN}]|<\\|")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[!-/:-@\\[-`{{-~]+")


def _byte_symbols() -> dict[int, str]:
    """Byte-level BPE's printable stand-in for every byte: itself if printable, else 256 and up."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class TextEncoder:
    """Encodes texts to little-endian id bytes; ``width`` is 2 or 4 bytes an id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.symbols = _byte_symbols()
        self.cache: dict[str, bytes] = {}
        self.direct = self._parts_stand_alone()

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _parts_stand_alone(self) -> bool:
        """Whether this tokenizer lower-cases and splits as ``_PARTS`` does."""
        probe = "The Étés' straße,  it's 42!!\n(antidisestablishmentarianism)*** x_y " + " ".join(_LATIN)
        return self._plain(probe) == self._latin(probe)

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin1").translate(self.symbols)
        return array("HI"[self.dtype.itemsize // 4], [t.id for t in self.model.tokenize(part)]).tobytes()

    def _latin(self, text: str) -> bytes:
        parts = _PARTS.findall(text.lower())
        cache = self.cache
        try:
            return b"".join(map(cache.__getitem__, parts))
        except KeyError:
            if len(cache) > CACHED_PARTS:
                cache.clear()
            for part in parts:
                if part not in cache:
                    cache[part] = self._part(part)
            return b"".join(map(cache.__getitem__, parts))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if not self.direct:
            return self._plain(text)
        if not _OTHER.search(text):
            return self._latin(text)
        # Only the words with other characters need the tokenizer's full path.
        words = re.split("[\t-\r ]+", text)
        return b"".join(self._plain(w) if _OTHER.search(w) else self._latin(w) for w in words)


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
