"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from metricroll.cluster import create_small_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key block record kind size members document salt digest lane ids score kept n_words removed _2".split()


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    """Generate random words. Texts from different seeds share almost no word trigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["alpha", "beta", "gamma", f"own{seed}"])
    return " ".join(words)


def edge_case_rows():
    """Return ``(doc_id, text)`` pairs covering nulls, duplicates, ties, unusual characters and very long texts."""
    plain_text = random_text("plain", 80)
    long_text = random_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, plain_text),
        (4, plain_text),
        (4, random_text("same id", 70)),
        (None, plain_text.upper()),
        (None, random_text("no id", 60)),
        (None, None),
        (-(2**62), "One"),
        (2**62, "one"),
        (5, "one two"),
        (6, "École K İ 漢字 😀 x y\x1cz\x85 a\0b a\0"),
        (7, "école k i̇ 漢字 😀 x y\x1cz\x85 a\0b a"),
        (8, long_text),
        (9, f"{long_text} and more"),
        (10, "x" * 20_000),
        (11, "again " * 5_000),
        (12, "again\n" * 60),
        (13, "<|endoftext|> 12 # $ % | it's"),
    ]


def make_documents_df(spark, rows, partitions=3, clashing=False):
    """Build a DataFrame of ``doc_id`` and ``text``. If ``clashing``, add ``CONFLICTING_COLUMNS``, all set to ``mine``."""
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    records = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(extra_columns, "mine")}
        for doc_id, text in rows
    ]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    return create_small_df(spark, records, schema).repartition(partitions)


def read_sample_rows(data_dir, table, *columns):
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows):
    """Sort tuples in the same order as ``tests.helpers.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
