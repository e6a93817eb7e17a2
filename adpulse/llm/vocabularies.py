"""Public subword vocabularies, loaded once per Python process from files given by path."""

from __future__ import annotations

import base64
import functools
import os
import re

BYTE_BPE = "byte_bpe_50k.tiktoken"

#: How the byte-level vocabulary splits text before merging: contractions, words, numbers, signs, spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_folder(folder: str | None = None) -> str:
    """``folder``, or else the one named by the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=4)
def byte_bpe(path: str):
    """The byte-level encoding whose merge ranks are in the file ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


def byte_bpe_in(folder: str | None = None):
    return byte_bpe(os.path.join(vocabulary_folder(folder), BYTE_BPE))


#: Longer runs of white space are cut out, since the split pattern can't look past them.
LONGEST_BLANK = 50_000
BLANK = re.compile(f"[\t-\r \x85\xa0  -     　]{{{LONGEST_BLANK},}}")


def token_ids(encoding, text: str) -> list[int]:
    """The ids of ``text``, whatever its length; special strings are ordinary text.

    As in the split pattern, a run of white space is one piece, but leaves its last
    character to what follows.
    """
    ids, done = [], 0
    for run in BLANK.finditer(text) if len(text) > LONGEST_BLANK else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[done:run.start()])
        ids += encoding.encode_ordinary(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:]) if ids else encoding.encode_ordinary(text[done:])
