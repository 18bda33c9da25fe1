"""Small made-up documents for the tests: copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed=0, count=120):
    """Rows with copies, near copies, shared passages, odd white space, blanks and nulls."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "don't", "a,b", "x\u00a0y", "日本語"]
    passages = [[rng.choice(words) for _ in range(rng.choice([19, 20, 21, 35]))] for _ in range(5)]
    texts = []
    for _ in range(count - 12):
        kind = rng.random()
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 5, 19, 20, 40, 90, 200]))]
        if kind < 0.3:
            place = rng.randrange(len(text) + 1)
            text[place:place] = rng.choice(passages)
        elif kind < 0.5 and texts:
            text = rng.choice(texts).split()
            if kind < 0.4:
                text[rng.randrange(len(text))] = "changed"
        elif kind < 0.55:
            text = text * 2
        texts.append(rng.choice([" ", " ", " ", "\n", "  ", "\t"]).join(text))
    texts += [None, None, "", " ", " \n\t ", "One word", "one WORD", "one word", texts[0].upper()]
    texts += ["same " * 300, "same " * 50, "\u2003wide space\u2003"]
    ids = rng.sample(range(10 * count), count)
    return [(i, t, "en", None, None if t is None else len(t)) for i, t in zip(ids, texts, strict=True)]
