"""Greedy longest-match token counts from an automaton that never builds a token.

The vocabulary is a trie of bytes. Where a text leaves the trie, a node's
failure link leads to the node for what remains after the longest tokens at its
start are popped, and the number popped is stored beside the link. So every byte
is read once and a text's count is a sum of popped counts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import pieces, row_sums, words

FEW = 16
NONE = -1


@dataclass(frozen=True)
class Automaton:
    """``child`` of node ``n`` by byte ``b`` is ``target[base[n] + b]`` where ``owner`` there is ``n``."""

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    link: np.ndarray
    popped: np.ndarray

    def counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Greedy token count of ``b' ' + word`` for each byte span, all spans advancing together."""
        total = np.zeros(len(start), np.int64)
        node = np.full(len(start), self.step(0, 32)[0], np.int64)
        at = start.copy()
        live = np.arange(len(start))
        while len(live) > FEW:
            here, byte = node[live], data[at[live]]
            slot = self.base[here] + byte
            fits = self.owner[slot] == here
            moved, stuck = live[fits], live[~fits]
            node[moved] = self.target[slot[fits]]
            at[moved] += 1
            total[stuck] += self.popped[node[stuck]]
            node[stuck] = self.link[node[stuck]]
            live = live[at[live] < end[live]]
        for i in live.tolist():
            here, n = int(node[i]), 0
            for byte in data[at[i] : end[i]].tolist():
                here, more = self.step(here, byte)
                n += more
            node[i], total[i] = here, total[i] + n
        left = np.flatnonzero(node)
        while len(left):
            total[left] += self.popped[node[left]]
            node[left] = self.link[node[left]]
            left = left[node[left] != 0]
        return total

    def step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and how many tokens that popped."""
        popped = 0
        while self.owner[self.base[node] + byte] != node:
            popped += int(self.popped[node])
            node = int(self.link[node])
        return int(self.target[self.base[node] + byte]), popped


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """The automaton of a vocabulary, which must hold every single byte so that each text has tokens."""
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for token in vocabulary:
        node = 0
        for byte in token:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                whole.append(False)
            node = children[node][byte]
        whole[node] = True
    if len(children[0]) < 256 or not all(whole[n] for n in children[0].values()):
        raise ValueError("the vocabulary lacks some single bytes")
    link, popped = [0] * len(children), [0] * len(children)
    queue = [0]
    for node in queue:
        for byte, child in children[node].items():
            queue.append(child)
            if whole[child]:
                link[child], popped[child] = 0, 1
                continue
            back, n = link[node], popped[node]
            while byte not in children[back]:
                n += popped[back]
                back = link[back]
            link[child], popped[child] = children[back][byte], n
    base, owner, target = _packed(children)
    return Automaton(base, owner, target, np.array(link), np.array(popped))


def _packed(children: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay all nodes' children into one array, each node's at its own offset, without overlaps.

    Nodes of several children come first, each at the first of a few places
    that fits or else behind all others; single children then fill the holes.
    """
    several = sorted((n for n, c in enumerate(children) if len(c) > 1), key=lambda n: -len(children[n]))
    single = [n for n, c in enumerate(children) if len(c) == 1]
    taken = bytearray(256 * (len(several) + 2) + len(single))
    base = np.zeros(len(children), np.int64)
    low, end = 256, 256
    for node in several:
        wanted = list(children[node])
        at = next((a for a in range(low, low + 64) if not any(taken[a + b] for b in wanted)), None)
        if at is None:
            low += 32
            at = end
        base[node] = at
        for b in wanted:
            taken[at + b] = 1
        end = max(end, at + max(wanted) + 1)
    holes = np.flatnonzero(np.frombuffer(taken, np.uint8)[512:] == 0)[: len(single)] + 512
    base[single] = holes - np.array([next(iter(children[n])) for n in single], np.int64)
    size = int(base.max()) + 257
    owner, target = np.full(size, NONE), np.zeros(size, np.int64)
    for node, below in enumerate(children):
        for byte, child in below.items():
            owner[base[node] + byte], target[base[node] + byte] = node, child
    return base, owner, target


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Each word, with one space before it, is cut greedily into the longest
    tokens of ``vocabulary``; by default the byte-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names. Null, empty and blank texts have none. Rows and
    ids are kept as they are. The automaton's size is that of the vocabulary.
    """
    tokens = vocabulary if vocabulary is not None else read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"))
                n = automaton.value.counts(found.raw, found.start, found.end)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found.counts), pa.array(row_sums(n, found.first))], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
