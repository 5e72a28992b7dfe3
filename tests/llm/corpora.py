"""Small synthetic corpora for the tests."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, length, vocabulary=400):
    return [
        f"w{rng.randrange(vocabulary)}{rng.choice(['', '', 'é', 'Ж', 'X', 'longerending'])}"
        for _ in range(length)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def generate_corpus_with_duplicates(seed, size=60):
    """Generate exact and near duplicates, shared passages, periodic texts and edge cases, with unordered IDs."""
    rng = random.Random(seed)
    passages = [generate_words(rng, rng.randrange(15, 70)) for _ in range(4)]
    texts = []
    for _ in range(size):
        if texts and rng.random() < 0.35:
            texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
        else:
            shared_passage = rng.choice(passages) if rng.random() < 0.6 else []
            texts.append(
                generate_words(rng, rng.randrange(5, 90))
                + shared_passage
                + generate_words(rng, rng.randrange(40))
            )
    joined_texts = [
        "".join(
            word + rng.choice([" "] * 30 + ["\n", "\t ", "\r\n", "\x0b"])
            for word in text
        )
        for text in texts
    ]
    edge_cases = [
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ab " * 21,
        "x y z " * 3000,
        "\x00" * 450,
    ]
    edge_cases += [
        "no break " * 25,
        "😀" * 70,
        joined_texts[0],
        joined_texts[0],
        " ".join(passages[0] * 2),
    ]
    ids = rng.sample(range(-50, 10_000), len(joined_texts) + len(edge_cases) - 1) + [
        2**40
    ]
    return list(zip(ids, joined_texts + edge_cases))


def with_conflicting_columns(df):
    """Add columns to `df` whose names collide with the operators' internal columns."""
    names = [
        "key",
        "start",
        "count",
        "spans",
        "covered",
        "kept",
        "rank",
        "score",
        "tile",
        "language",
        "_salt",
    ]
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in names if name not in df.columns)
    )


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
