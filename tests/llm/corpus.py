"""Small test corpora. All words and texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "key spans score size rates rate salt draw copies fingerprint label votes words count row item_id rated_source"
).split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_VOCABULARY = [
    "".join(random.Random(rank).choices(_SYLLABLES, k=1 + (rank > 20) + (rank > 400)))
    for rank in range(3000)
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def words(seed, count):
    """Sample words from a Zipf distribution to mimic natural language."""
    return random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=count)


def prose(seed, count=120):
    """Generate text with ten words per sentence and three sentences per line."""
    sampled_words = words(seed, count)
    sentences = [
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, texts, ids=None, sources=None, partitions=3):
    """Create a documents DataFrame from ``texts``, with IDs starting at 0 unless ``ids`` is given."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "xx", source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def by_id(frame):
    rows = frame.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÄÖ İ    😀 漢字\x00\x1f end",
    "x" * 5000,
]
