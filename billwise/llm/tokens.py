"""Public tokenizers inside Spark tasks.

Tokenizer files are read where the job starts and travel with the task code, so
executors need no copy of the folder.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_PAIR_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as the tokenizers see it.
WHITE = "\t-\r \x85\xa0  -     　"
SPACED_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
KNOWN_WORDS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> tuple[str, bytes]:
    """Name and content of a tokenizer file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        return name, file.read()


@lru_cache(maxsize=4)
def byte_pair_encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """A fast encoder with the ids of a byte-level BPE ``tokenizer.json``.

    Special strings inside a text become their special ids, as that library
    does by default.
    """
    spec = json.loads(content)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes bytes as printable characters: those that print stand for themselves, the others follow from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_PAIR_WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def _drops_white_space(spec: dict) -> bool:
    """True where white space only separates words, so that its kind and length never matter."""
    first = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True


def _cuts_at_white_space(spec: dict) -> bool:
    """True where no token spans the end of a word and the white space after it."""
    return _drops_white_space(spec) or (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel"


def ignores_white_space(name: str, content: bytes) -> bool:
    """True where runs of white space can be made one space without a change in the tokens."""
    return name.endswith(".json") and _drops_white_space(json.loads(content))


@lru_cache(maxsize=4)
def token_counter(name: str, content: bytes) -> Callable[[Iterable[str]], list[int]]:
    """Counts the tokens of texts with the library that the file is for, without added special tokens.

    Where words are encoded on their own, their counts are remembered, up to a
    fixed number of words at a time.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(list(texts), num_threads=1)]
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]
    if not _cuts_at_white_space(json.loads(content)):
        return encode
    known: dict[str, int] = {}

    def count(texts: Iterable[str]) -> list[int]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = [SPACED_WORD.findall(text) for text in texts]
        new = list(set().union(*words).difference(known))
        known.update(zip(new, encode(new)))
        return [sum(map(known.__getitem__, w)) for w in words]

    return count
