"""Token ids of byte-level tokenizer files.

A file lists the vocabulary and the special tokens.  Ids come from an encoder that
works on ranks: tokens of these vocabularies are numbered in the order in
which they merge.  Its pattern gives up on very long runs of white space; such
texts go through the file's own tokenizer, which is slower and gives the same ids.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family part a text before merging.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.cache
def byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable
    characters of Latin-1 stand for themselves, the other bytes for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Ids of texts by the tokenizer file ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = byte_of_letter()
        special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        #: The bytes of each token that is not special.
        self.bytes = {number: bytes(letters[x] for x in token)
                      for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.ranks = tiktoken.Encoding(path, pat_str=PARTS, special_tokens=special,
                                       mergeable_ranks={token: number for number, token in self.bytes.items()})

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``.  With ``special``, the names of special tokens in it
        become those tokens; without, they are ordinary text."""
        try:
            return self.ranks.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            self.tokenizer.encode_special_tokens = not special
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def byte_level(path: str) -> ByteLevelTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return ByteLevelTokenizer(path)
