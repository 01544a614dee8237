import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rateloom.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, longest, least, top):
    """Counts every phrase of every piece, then scores every cut."""
    counts, words = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(zip(*(found[i:] for i in range(size))))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = [n for q, n in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * n >= 50 * a for n in inside):
                continue
            score, _, left, right = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (3, 5), (2, 2000), (4, 2000)])
def test_equals_brute_force(documents, longest, top):
    draw = random.Random(longest)
    ends = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ", " \r\n"]
    docs = [("".join(draw.choice("a B b c d é \U0001f600 ﬀ".split()) + draw.choice(ends)
                     for _ in range(draw.randrange(200))), draw.choice(["en", "de", None])) for _ in range(40)]
    docs += [docs[0]] * 5 + [(None, "en"), ("", "en"), ("...", None)]
    made = documents(*[(i, text, lang, None) for i, (text, lang) in enumerate(docs)])
    found = phrases.collocations(made, longest, least=4, top=top).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, longest, 4, top)


def test_large_counts_are_exact(spark):
    big = 3_000_000_000
    counted = spark.createDataFrame(
        [("en", "a", "b", big), ("en", "b", None, big + 1), ("en", "a", None, 7)], "lang string, w1 string, w2 string, n bigint")
    found = {tuple(r["words"]): r["n"] for r in phrases.phrase_counts(counted).collect()}
    assert found == {(): 2 * big + 8, ("a",): big + 7, ("b",): big + 1, ("a", "b"): big}
    best = phrases.scored(phrases.phrase_counts(counted), 2).first()
    assert best["score"] == 1_000_000 * big * big // ((big + 7) * (big + 1))


def test_windows_of_all_tasks_are_added_up(documents):
    made = documents(*[(i, "a b c. a b d", "en", None) for i in range(40)]).repartition(4)
    found = sorted(map(tuple, phrases.windows(made, 3, least=20).collect()), key=str)
    assert found == sorted([
        ("en", "a", "b", "c", 40), ("en", "b", "c", None, 40), ("en", "c", None, None, 40),
        ("en", "a", "b", "d", 40), ("en", "b", "d", None, 40), ("en", "d", None, None, 40)], key=str)


@pytest.mark.parametrize("chunk, held", [(1 << 24, 1 << 20), (40, 3)])
def test_windows_counted_in_many_chunks(monkeypatch, chunk, held):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    monkeypatch.setattr(phrases, "HELD_WINDOWS", held)
    draw = random.Random(1)
    words = ["a", "b\x1cc", "\u00a0", "d\u0085"]  # none of these characters parts words
    texts = [" ".join(draw.choices(words, k=draw.randrange(12))) for _ in range(60)]
    batches = pa.table({"lang": ["en"] * 60, "text": [t.encode() for t in texts]}).to_batches(max_chunksize=7)
    all_known = SimpleNamespace(value=np.full(1 << phrases.TABLE_BITS - 3, 255, np.uint8))
    parts = defaultdict(list)
    for batch in phrases._count_windows(3, all_known)(iter(batches)):
        for i, part in enumerate(batch["part"].to_pylist()):
            parts[part].append(batch.slice(i, 1))
    found = Counter()
    for rows in parts.values():
        for batch in phrases._merge_windows(3, 1)((pa.scalar("en"),), iter(rows)):
            found.update({tuple(r["words"]): r["n"] for r in batch.to_pylist()})
    split = [t.split(" ") for t in texts if t]
    assert found == Counter(tuple(t[i:i + 3]) for t in split for i in range(len(t)))


def test_no_documents(documents):
    assert phrases.collocations(documents()).collect() == []
