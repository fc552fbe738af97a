import random
import re
from collections import Counter, defaultdict

from feedline.llm import phrases


def collocations_by_counting_all(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        within = {q[i : i + k] for q, n in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if n >= f[q[i : i + k]]}
        scored = []
        for p in frequent.keys() - within:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def mined(docs, *limits):
    longest, least, top = limits
    return sorted(tuple(r) for r in phrases.collocations(phrases.frequent_phrases(docs, longest, least), top).collect())


def test_phrases_of_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    draw = random.Random(3)
    vocabulary = ["The", "a", "xé", "b!", "c", "don't", "zz.", "x,y", " ", "a\tc\n"]
    rows = [(" ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "en"), ("only once", "fr")]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "text string, lang string, words int, n int")
    for limits in ((5, 5, 50), (3, 40, 7)):
        assert mined(docs, *limits) == collocations_by_counting_all(rows, *limits) != []


def test_long_and_repeated_texts(spark):
    rows = [("on and on " * 30000, "en")] * 3 + [("new york", "en")] * 150
    assert mined(spark.createDataFrame(rows, "text string, lang string"), 5, 100, 9) == collocations_by_counting_all(rows, 5, 100, 9)


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], "text string, lang string"), 5, 100, 9) == []
