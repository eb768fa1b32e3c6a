"""Group spelling variants of words by permuterm rotations.

Every word gets a mark at its end and is turned round at each of its letters.
Two words that differ by one replaced letter have a rotation each that ends in
this letter and is equal before it; if a letter is missing from one of them, its
whole rotation equals the other's without the last letter.  So near words are
the groups of equal beginnings among the sorted rotations.  A beginning can be
followed by one letter of the alphabet or by none, which bounds the groups.

Words are numbered in code-point order, and rotations carry these numbers.
Beginnings of more than ``LONGEST`` letters are replaced by a polynomial hash,
found without writing them out, so that a very long word stays cheap.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, slices
from clicktable.operators.numbering import numbered, placed
from clicktable.session import staged
from clicktable.sources.tables import read_table

RUN = re.compile("[a-zÀ-ÿ]+")
BREAK = re.compile("[^A-Za-zÀ-ÿ]")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = "$"
LONGEST = 64
PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D1CE4E5B9A3F


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in lower case (A-Z only), cut between words."""
    low = 0
    while low < len(text):
        found = BREAK.search(text, low + size)
        high = found.end() if found else len(text)
        yield text[low:high].encode("utf-8", "replace").translate(LOWER).decode("utf-8")
        low = high


def count_batches(one_in: int | None, shortest: int, most: int = 1 << 19):
    """Counts of the words of many texts; memory stays near ``most`` different words."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def apply(batches):
        total: Counter = Counter()
        for batch in slices(batches, "_text"):
            for name, text in zip(batch.column("_id").to_pylist(), batch.column("_text").to_pylist()):
                start = crc32(f"{'' if name is None else name}:".encode())
                for piece in pieces(text or ""):
                    for word, n in Counter(RUN.findall(piece)).items():
                        if one_in and not (state := crc32(word.encode(), start)) % one_in:
                            at = state % len(word)
                            word = word[:at] + word[at + 1 :]
                        if len(word) >= shortest:
                            total[word] += n
                if len(total) > most:
                    yield table(total)
                    total.clear()
        yield table(total)

    return apply


def count_words(docs: DataFrame, one_in: int | None = None, shortest: int = 7, least: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters with at least ``shortest`` letters and ``least`` occurrences.

    With ``one_in``, about one in so many words of each document loses a letter,
    which id and word decide: misspelled rows to try a grouping on.  Null texts
    have no words.
    """
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    return map_batches(rows, count_batches(one_in, shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def beginnings(word: str) -> Iterator[tuple[str, bool]]:
    """Each rotation without its last letter, then each whole rotation; whether it may stand for a missing letter twice.

    A letter that is missing from a run of equal letters could be any of them.
    Such pairs count at the run's last letter; the others are marked, as all whole rotations are.
    """
    size = len(word)
    if size < LONGEST:
        for i in range(size):
            yield word[i + 1 :] + END + word[:i], word[i + 1 : i + 2] == word[i]
        for i in range(size + 1):
            yield word[i:] + END + word[:i], True
        return
    sums, powers = [0], [1]
    for letter in word:
        sums.append((sums[-1] * BASE + ord(letter)) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)

    def turned(start: int, end: int) -> str:
        """The beginning made of word[start:], the mark and word[:end]."""
        rest = sums[size] - sums[start] * powers[size - start]
        return f"#{((rest * BASE + ord(END)) * powers[end] + sums[end]) % PRIME}"

    for i in range(size):
        yield (turned(i + 1, i) if size > LONGEST else word[i + 1 :] + END + word[:i]), word[i + 1 : i + 2] == word[i]
    for i in range(size + 1):
        yield turned(i, i), True


def rotate(batches):
    """``beginning, at, n, marked`` for all rotations of each word."""
    for batch in batches:
        keys, marks, ats, counts = [], [], [], []
        for word, at, n in zip(*(batch.column(c).to_pylist() for c in ("word", "at", "n"))):
            for key, mark in beginnings(word):
                keys.append(key)
                marks.append(mark)
                ats.append(at)
                counts.append(n)
                if len(keys) == 1 << 16:
                    yield pa.RecordBatch.from_pydict({"beginning": keys, "at": ats, "n": counts, "marked": marks})
                    keys, marks, ats, counts = [], [], [], []
        if keys:
            yield pa.RecordBatch.from_pydict({"beginning": keys, "at": ats, "n": counts, "marked": marks})


def near_words(words: DataFrame) -> DataFrame:
    """``at, n_near`` and ``best`` (``less``: its n, negative; ``at``) of the words (``word, at, n``) that have near ones."""
    turned = map_batches(words.select("word", "at", "n"), rotate, "beginning string, at long, n long, marked boolean")
    group = Window.partitionBy("beginning")
    sorted_group = group.orderBy(F.desc("n"), "at")
    one = F.struct((-F.col("n")).alias("less"), "at")
    scanned = turned.select(
        "at",
        F.when(F.row_number().over(sorted_group) == 1, F.lead(one).over(sorted_group)).otherwise(F.first(one).over(sorted_group)).alias("best"),
        (F.count("*").over(group) - 1 - F.when(F.col("marked"), F.count_if("marked").over(group) - 1).otherwise(0)).alias("n_near"),
    )
    return scanned.filter("best IS NOT NULL").groupBy("at").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``at, root`` for ``at, form``: where forms lead to in the end.  The way behind each word doubles in every step."""
    found = staged(forms.select("at", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("at").alias("root"), F.col("root").alias("_next"))
        found = staged(found.join(further, "root", "left").select("at", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        if found.filter("_moved").isEmpty():
            return found.drop("_moved")
        found = found.drop("_moved")


def group_spellings(counts: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``; words are distinct.

    Words are near if one letter is inserted, deleted or replaced.  A word's
    ``form`` is its most frequent near word (ties: the first in code-point order)
    if that is at least ``times`` as frequent, else null; ``root`` is where forms
    lead to, the word itself if it has none.  ``times`` is 2 or more.
    """
    words = staged(numbered(placed(counts, [], ["word"]), [], ["word"], "at"), "words")
    near = staged(near_words(words), "near-words")
    own = words.join(near, "at", "left")
    form_n = -F.col("best.less")
    own = staged(own.select("at", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form_n >= times * F.col("n"), F.col("best")).alias("form")), "forms")
    variants = own.filter("form IS NOT NULL").select("at", F.col("form.at").alias("form"))
    named = lambda c: words.select(F.col("at").alias(c), F.col("word").alias(f"{c}_word"))
    led = variants.join(follow(variants), "at").join(named("form"), "form").join(named("root"), "root").select("at", "form_word", "root_word")
    return own.join(led, "at", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", (-F.col("form.less")).alias("form_n")
    )


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, of which one in 31 loses a letter first."""
    return group_spellings(count_words(read_table(spark, folder, "documents"), one_in=31))
