"""Target sampling and spelling variants, on texts made up for these tests, against plain Python."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from clicktable.llm import target_sampling
from clicktable.llm.spelling import LONGEST, count_words, group_spellings
from clicktable.llm.target_sampling import draw_like, rank_like

DOCS = "doc_id long, text string, rank string, score int"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def expected_ranks(docs, target, longest, buckets, percent, least):
    own = {i: features(t, longest) for i, t in docs}
    bucket = lambda f: crc32(f) % buckets
    s, t = Counter(bucket(f) for fs, _ in own.values() for f in fs), Counter(bucket(f) for x in target for f in features(x, longest)[0])
    n, m = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (n + buckets) / ((s[b] + 1) * (m + buckets)))) for b in range(buckets)}
    found = {}
    for i, (fs, _) in own.items():
        weight, noise = sum(gain[bucket(f)] for f in fs), int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), None]
    able = sorted((i for i in own if own[i][1] >= least), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        found[i][3] = rank
    return {i: tuple(x) for i, x in found.items()}


def some_texts():
    draw = random.Random(4)
    words = ["Zebra", "été", "x1", "the", "OF", "naïve", "日本", *(f"w{i}" for i in range(60))]
    texts = {i: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randrange(60))) for i in range(300)}
    return texts | {900: None, 901: "", 902: "--- !", 903: "LONG " * 30_000, 904: "y" * 100_000}


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_ranks_against_plain_python(spark, monkeypatch, longest):
    monkeypatch.setattr(target_sampling, "HEAD_SIZE", 20)  # some words in the head, some in the tail
    texts, target = some_texts(), ["Zebra x1 zebra été", None, "the zebra of x1"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], DOCS)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r[0]: tuple(r[1:]) for r in rank_like(docs, wanted, longest=longest, buckets=500).collect()}
    assert found == expected_ranks(list(texts.items()), target, longest, 500, 10, 20)


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "one two three " * i, "x", i) for i in range(30)] + [(None, "one " * 40, None, 0)], DOCS)
    wanted = spark.createDataFrame([("two",)], "text string")
    drawn = draw_like(docs, wanted, percent=50)
    assert drawn.schema.names == docs.schema.names and 0 < drawn.count() <= 12
    assert draw_like(docs.limit(0), wanted.limit(0)).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def expected_groups(counts):
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in around.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}
    found = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, counts[word], len(around[word]), counts.get(form.get(word)))
    return found


def test_groups_against_all_pairs(spark):
    draw, counts = random.Random(8), {}
    for size in [7, 8, 8, 9, 12, LONGEST - 2, LONGEST - 1, LONGEST, LONGEST + 1, 90]:
        word = "".join(draw.choices("aabé", k=size))
        for step in range(25):
            counts[word] = draw.choice([2, 3, 25, 40, 400, 5000])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b", "é" + word[at]]) + word[at + 1 :]
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected_groups(counts)


def test_words_of_documents(spark):
    long = "Ab" * 30_000
    rows = [(1, f"Straße naïveté-NAÏVETÉ {long}"), (2, f"naïveté {long.lower()} Letters"), (2, "letters letters"), (None, "letters"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)
    assert {r.word: r.n for r in count_words(docs).collect()} == {"naïveté": 2, long.lower(): 2, "letters": 4}
    damaged = count_words(docs, one_in=1, shortest=1, least=1)
    at = crc32("1:straße".encode()) % 6
    assert "straße"[:at] + "straße"[at + 1 :] in {r.word for r in damaged.collect()}
    found = {r.word: r.n_near for r in group_spellings(count_words(docs)).collect()}
    assert found == {"naïveté": 0, long.lower(): 0, "letters": 0}
    assert group_spellings(count_words(docs.limit(0))).count() == 0
