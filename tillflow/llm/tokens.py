"""Token ids of many texts with a public vocabulary file."""

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np

#: How byte-level BPE of this family splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Names that have an id of their own.
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def patient_tokenizer(path: str):
    """A slower tokenizer that takes any text. path: the vocabulary as JSON."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encoder(path: str) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and where each text's ids begin. The names in
    SPECIAL become one id each. path: a file of ranked byte-pair merges, with the same
    vocabulary as JSON beside it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def ids_of(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            # A run of about a million blanks is more than its pattern search can hold.
            return patient_tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(ids_of(t.decode("utf-8", "replace")), "<u4") for t in texts]
        return np.concatenate(found), np.concatenate([[0], np.cumsum([len(ids) for ids in found])])

    return encode
