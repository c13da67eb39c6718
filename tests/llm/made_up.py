"""Small corpora that the tests invent, with odd rows among them."""

import random
import re

WORDS = ["straw", "Éclair", "mill", "the", "of", "river", "a-b", "tin", "x1", "ÀB", "corn", "sun"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def texts(seed=1, n=60):
    """Random texts, some of them near and exact copies; null, empty, blank and very long ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(WORDS) + (str(rng.randrange(400)) if rng.random() < 0.7 else "")
    out = [None, "", " \t\n", "one", "One", "a b c", "w" * 5000, " ".join(word() for _ in range(20_000))]
    for _ in range(n):
        own = [word() for _ in range(rng.randrange(3, 120))]
        out.append(" ".join(own))
        if rng.random() < 0.5:
            for _ in range(rng.randrange(1, 4)):
                own[rng.randrange(len(own))] = word()
                out.append("\n".join(own))
        if rng.random() < 0.2:
            out.append(out[-1])
    return out


def documents(spark, found):
    """A table of the texts; its other columns have names that the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x", 2.0) for i, t in enumerate(found)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, _text string, score double").repartition(5)
