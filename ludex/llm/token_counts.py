"""Token counts of whole documents, as the ``tokenizers`` library gives them.

Huge documents are encoded in overlapping chunks with token offsets. Two
neighbouring chunks are spliced where both start a token on white space that
follows another character: a byte-level tokenizer always splits there, so the
tokens on either side do not depend on the rest of the text. If the overlap
holds no such place, it is widened, up to the end of the document. This keeps
the library's working memory bounded by the chunk.

Documents within one chunk are counted between the same safe places, word by
word, and each distinct word is encoded once per worker.

A null text counts as empty. Special tokens in a text count as the library
counts them by default; none are added.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F, types as T

from ludex.llm.text import UNICODE_SPACE, values_of_words

#: Counted words a worker remembers.
REMEMBERED_WORDS = 600_000

_SAFE_PLACE = f"(?<=[^{UNICODE_SPACE}])[{UNICODE_SPACE}]"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition), {}


def count_huge(text: str, tokenizer, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, from encodings of at most ``chunk + overlap`` characters
    unless an overlap has to be widened."""
    total, start = 0, 0
    safe = re.compile(_SAFE_PLACE)
    while True:
        middle, width = start + chunk, overlap
        while True:
            stop = min(len(text), middle + width)
            here = _starts(tokenizer, text, start, stop)
            if stop == len(text):
                return total + len(here)
            after = set(_starts(tokenizer, text, middle, stop))
            shared = after.intersection(here)
            # The last word may go on beyond the chunk, so it never decides.
            places = [m.start() for m in safe.finditer(text, middle, stop)]
            splice = next((p for p in places[:-1] if p in shared), None)
            if splice is not None:
                break
            width *= 2
        total += sum(at < splice for at in here)
        start = splice


def _starts(tokenizer, text: str, start: int, stop: int) -> list[int]:
    """Where the tokens of ``text[start:stop]`` begin in ``text``."""
    encoded = tokenizer.encode(text[start:stop], add_special_tokens=False)
    return [start + a for a, _ in encoded.offsets]


def counter(definition: str, chunk: int = 65_536, overlap: int = 1_024) -> Callable:
    """A column function from text to its number of tokens.

    ``definition`` is the content of a byte-level tokenizer's JSON file.
    """
    pre = json.loads(definition)["pre_tokenizer"] or {}
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError("only byte-level tokenizers without a prefix space are supported")

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        tokenizer, known = _tokenizer(definition)
        huge = texts.str.len() > chunk + overlap

        def learn(words: list[str]) -> Iterable[int]:
            return map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False))

        counts = pd.Series(0, texts.index, dtype="int64")
        counts[~huge] = np.fromiter(map(sum, values_of_words(
            texts[~huge], known, learn, REMEMBERED_WORDS)), np.int64)
        counts[huge] = np.fromiter((count_huge(t, tokenizer, chunk, overlap)
                                    for t in texts[huge]), np.int64)
        return counts

    return count
