"""Token ids of a byte-level vocabulary."""

from __future__ import annotations

import json

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones as they are, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Ids as the tokenizer file's own library gives them, special strings included, at several times its speed."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._path = path
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in w): i for w, i in content["model"]["vocab"].items() if w not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)

    def encode(self, text: str) -> list[int]:
        try:
            return self._encoding.encode(text, allowed_special=self._special, disallowed_special=())
        except ValueError:  # a run of about a million spaces or more is too much for its pattern matcher
            from tokenizers import Tokenizer

            return Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids
