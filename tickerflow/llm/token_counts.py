"""Token counts under a vocabulary, with one forward pass per shared prefix.

A text is first cut into pre-tokens.  The most probable way to build a
pre-token from vocabulary entries is found byte by byte; what is known about a
prefix serves every pre-token that begins with it.  Walking the sorted distinct
pre-tokens visits their trie depth first, so only one branch is in memory.
"""

from __future__ import annotations

import base64
import math
import os
from collections import deque

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies cut text: contractions, words, numbers and other signs, each
# with the blank before it, and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pre-tokens whose counts a task remembers.
REMEMBERED = 500_000
# A pre-token of more bytes shares no prefixes: only the scores that a next token can reach are kept.
LONGEST = 4096


def read_vocabulary(path: str | None = None) -> dict[bytes, float]:
    """Log-probabilities from a file of ``base64-token rank`` lines.

    Ranks become probabilities by Zipf's law.  Without a path, the file
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names is read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    total = math.log(len(ranks)) + 0.5772
    return {token: -math.log((rank + 1) * total) for token, rank in ranks.items()}


def count_tokens(pre_tokens: list[bytes], vocabulary: dict[bytes, float]) -> dict[bytes, int]:
    """Tokens in the most probable segmentation of each distinct pre-token; of equals, the shortest.

    A byte that is not in the vocabulary counts as a token of very low probability.
    """
    longest = max(map(len, vocabulary), default=1)
    unknown = min(vocabulary.values(), default=0.0) - 10

    def following(word: bytes, end: int, scores: list | deque) -> tuple[float, int]:
        """The best score of the first ``end`` bytes, from those of the prefixes before it."""
        score, tokens = scores[-1]
        best = (score + vocabulary.get(word[end - 1 : end], unknown), tokens - 1)
        for start in range(max(0, end - longest), end - 1):
            own = vocabulary.get(word[start:end])
            if own is not None:
                score, tokens = scores[start - end]
                best = max(best, (score + own, tokens - 1))
        return best

    result = {}
    # (log-probability, minus the number of tokens) of the current branch's prefixes.
    forward, last = [(0.0, 0)], b""
    for word in sorted(pre_tokens):
        if len(word) > LONGEST:
            recent = deque([(0.0, 0)], maxlen=longest)
            for end in range(1, len(word) + 1):
                recent.append(following(word, end, recent))
            result[word] = -recent[-1][1]
            continue
        shared = len(os.path.commonprefix([last, word]))
        del forward[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            forward.append(following(word, end, forward))
        result[word] = -forward[-1][1]
        last = word
    return result


def token_counts(docs: DataFrame, vocabulary: dict[bytes, float]) -> DataFrame:
    """(doc_id, n_pre_tokens, n_tokens) for the whole text of every row of ``docs`` (doc_id, text).

    A null or empty text has none.  Repeated rows are all returned.
    """

    def count(batches):
        pattern, known = regex.compile(PRE_TOKEN), {}
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [pattern.findall(text.as_py() or "") for text in part.column(1)]
                new = {word for words in found for word in words}.difference(known)
                if len(known) > REMEMBERED:
                    known, new = {}, {word for words in found for word in words}
                encoded = {word: word.encode("utf-8", "replace") for word in new}
                counts = count_tokens(list(set(encoded.values())), vocabulary)
                known.update({word: counts[data] for word, data in encoded.items()})
                columns = [[len(words) for words in found], [sum(map(known.__getitem__, words)) for words in found]]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_pre_tokens", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_pre_tokens long, n_tokens long")
