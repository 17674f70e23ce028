"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"

# How byte-level BPE files write the bytes that are not printable: as the characters
# from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The pieces that byte-level BPE tokenizers merge within.  The last two patterns differ
# only on runs of white space; without the look-ahead, matching takes half the time.
_PIECES = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_PIECES_WITH_RUNS = _PIECES.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_RUN = re.compile(r"\s\s")
# A long run of white space is a piece of its own, without its last character if more text
# follows.  It is cut out first, as the look-ahead would keep a state for each character.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(rf"((?<!{_SPACE}){_SPACE}{{9999,}}(?:(?={_SPACE})|\Z))")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read where the job starts and sent to its tasks.

    ``path`` defaults to the byte-level BPE file in the folder ``$TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Texts to token ids.

    ``definition`` is a byte-level BPE tokenizer whose ids follow its merges, so that
    the ids can serve as merge ranks, which is what the faster library takes.  With
    ``special``, strings of special tokens get their ids; else they are ordinary text.
    """

    def __init__(self, definition: str, special: bool = False):
        import tiktoken

        found = json.loads(definition)
        added = {t["content"]: t["id"] for t in found["added_tokens"]}
        # The narrowest type that holds every id.
        self.id_type = "<u2" if max([*found["model"]["vocab"].values(), *added.values()]) < 1 << 16 else "<u4"
        ranks = {bytes(map(_BYTES.__getitem__, t)): i for t, i in found["model"]["vocab"].items() if t not in added}
        merged = [ranks[bytes(map(_BYTES.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))] for m in found["model"]["merges"]]
        if merged != sorted(merged) or found["pre_tokenizer"]["type"] != "ByteLevel" or found["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
        self._plain, self._runs = (tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (_PIECES, _PIECES_WITH_RUNS))
        self._special = added if special else {}
        # Longer strings first, so that none hides behind its own beginning.
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None

    def _pieces(self, text: str) -> Iterator[list[int]]:
        for i, part in enumerate(self._marks.split(text) if self._marks else [text]):
            if i % 2:
                yield [self._special[part]]
            elif not _RUN.search(part):
                yield self._plain.encode_ordinary(part)
            else:
                for j, rest in enumerate(_LONG_RUN.split(part)):
                    yield (self._plain if j % 2 else self._runs).encode_ordinary(rest)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; none for a null text."""
        if not text:
            return np.zeros(0, "<u4")
        return np.concatenate([np.array(ids, "<u4") for ids in self._pieces(text)])
