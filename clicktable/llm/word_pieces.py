"""How many word pieces texts have, without building the pieces.

Greedy longest-match pieces of a word are found in one pass over its bytes by
an automaton: a trie of the vocabulary whose nodes also say where to go on when
no longer piece fits, and how many pieces are complete by then.
"""

from __future__ import annotations

import json
import os
from collections import deque
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktable.llm.words import map_batches, slices
from clicktable.sources.tables import read_table

MOST_CACHED = 200_000
#: Longer words, such as embedded data, are counted each time.
LONGEST_CACHED = 64


def byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def vocabulary(tokenizer: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file, without its special tokens."""
    letters, content = byte_letters(), json.loads(tokenizer)
    special = {t["content"] for t in content["added_tokens"]}
    return [bytes(letters[c] for c in word) for word in content["model"]["vocab"] if word not in special]


class Automaton(dict):
    """Counts pieces by word, remembering counts.  Words have a space before them; pieces inside a word have none."""

    def __init__(self, pieces: list[bytes]):
        #: (node * 256 + byte) -> node; node 0 begins words, node 1 begins what is left of them.
        self.next: dict[int, int] = {}
        whole = [False, False]
        for piece in pieces:
            node = 0 if piece[:1] == b" " else 1
            for byte in piece:
                at = node * 256 + byte
                node = self.next.get(at) or self.next.setdefault(at, len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = True
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        below: dict[int, list[tuple[int, int]]] = {}
        for at, node in self.next.items():
            below.setdefault(at >> 8, []).append((at & 255, node))
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for byte, node in below.get(parent, ()):
                queue.append(node)
                if whole[node]:  # the piece up to here is complete; go on behind it
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                back, popped = self.fail[parent], self.popped[parent]
                while back >= 0 and back * 256 + byte not in self.next:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back * 256 + byte], popped

    def __missing__(self, word: str) -> int:
        """Number of pieces, remembered unless the word is long."""
        count = self.pieces(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = count
        return count

    def pieces(self, word: str) -> int:
        """Number of pieces; 1 for a word that the vocabulary can't spell."""
        node, count = 0, 0
        after, fail, popped = self.next, self.fail, self.popped
        for byte in (" " + word).encode():
            while (to := after.get(node * 256 + byte)) is None:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = to
        while node > 1:
            count += popped[node]
            node = fail[node]
        return count if node == 1 else 1


_automata: dict[bytes, Automaton] = {}


def count_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``n_words`` and ``n_pieces``; 0 for null texts and texts without words.

    ``tokenizer``: path of a byte-level tokenizer file.  Words are separated by white space.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def apply(batches):
        file = blake2b(content.encode()).digest()
        if file not in _automata:
            _automata[file] = Automaton(vocabulary(content))
        automaton = _automata[file]
        for batch in slices(batches, text):
            if len(automaton) > MOST_CACHED:
                automaton.clear()
            words = [(t or "").split() for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                id: batch.column(id),
                "n_words": pa.array([len(w) for w in words], pa.int64()),
                "n_pieces": pa.array([sum(map(automaton.__getitem__, w)) for w in words], pa.int64()),
            })

    rows = docs.select(id, text)
    return map_batches(rows, apply, f"`{id}` {dict(rows.dtypes)[id]}, n_words long, n_pieces long")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document, to plan token budgets."""
    return count_pieces(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
