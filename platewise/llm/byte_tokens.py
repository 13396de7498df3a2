"""Encoding whole texts with a byte-level BPE tokenizer.

Where a tokenizer's ids follow the order of its merges, ``tiktoken`` gives the
same ids several times faster.  Texts that may hold special tokens, and
tokenizers of other kinds, are encoded by ``tokenizers`` itself.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from platewise.llm.tokens import _byte_symbols

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at once; longer texts are cut where no token can span.
SLICE = 1 << 18
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_PROBE = "The Étés' straße, it's   42!!\n\n (antidisestablishmentarianism)*** x_y 漢字 ½ \t"


class ByteEncoder:
    """Encodes texts to arrays of ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        bytes_of = {c: b for b, c in _byte_symbols().items()}
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in self.tokenizer.get_vocab(False).items()
                 if all(c in bytes_of for c in token)}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        for t in special:
            ranks.pop(t.encode(), None)
        self.fast = None
        if len(ranks) >= 256:
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            if self.fast.encode_ordinary(_PROBE) != self._plain(_PROBE):
                self.fast = None

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return np.zeros(0, "<u4")
        if self.fast is None or self.special.search(text):
            return np.array(self._plain(text), "<u4")
        parts, start = [], 0
        while start < len(text):
            end = _WORD_END.search(text, start + SLICE) if len(text) - start > SLICE else None
            stop = end.start() if end else len(text)
            parts.append(np.array(self.fast.encode_ordinary(text[start:stop]), "<u4"))
            start = stop
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return ByteEncoder(path)
