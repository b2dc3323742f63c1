"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing er an th on ed wh ou ly st re".split(),
    "bb": "sch ung ein ber ü keit ach ß zu ge pf ie".split(),
    "cc": "ción os ñ ado que ra ll í mente do ez ga".split(),
}
SYNTHETIC_INSULTS = [
    f"zorblax{suffix}" for suffix in ("a", "en", "ik", "os", "ul", "et")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖÜ İstanbul ΣΑΣ 😀 漢字かな é",
    "äöü İstanbul ΣΑΣ 😀 漢字かな é",
    "no break space\x1fseparator\x85next\x00nul",
    "12345 67890 !!!",
    "line\nline\n\n \nline \nline\r\nline\r\n",
    "a b c d e a b c d e f a b c d",
    "x" * 70_000,
    "many words in a very long text " * 40_000,
]


def generate_text(rng: random.Random, lang: str = "aa", n_words: int = 120) -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def corrupt_text(rng: random.Random, text: str, variant: int) -> str:
    """Degrade ``text`` with menu-style separators, symbol noise, all caps or repeated words."""
    words = text.split()
    return [
        " | ".join(words),
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:30] for _ in range(4)),
    ][variant % 4]


def make_labelled_corpus(n_docs: int = 600) -> tuple[list[dict], list[dict]]:
    """Generate documents and true labels. Every 7th is low quality, every 9th is toxic, and a third share a source."""
    rng, documents, labels = random.Random(1), [], []
    for doc_id in range(n_docs):
        lang = rng.choice(["aa", "aa", "bb", "cc"])
        words = generate_text(rng, lang, rng.randint(40, 200)).split(" ")
        is_low_quality = doc_id % 7 == 0
        is_toxic = doc_id % 9 == 0
        for insult in rng.choices(SYNTHETIC_INSULTS, k=3 * is_toxic):
            words.insert(rng.randrange(25), insult)
        text = (
            corrupt_text(rng, " ".join(words), doc_id // 7)
            if is_low_quality
            else " ".join(words)
        )
        source = "large" if doc_id % 3 == 0 else f"small{doc_id % 8}"
        documents.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": source,
                "n_chars": len(text),
            }
        )
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(not is_low_quality),
                "toxic": int(is_toxic),
            }
        )
    return documents, labels


def make_edge_case_corpus() -> tuple[list[dict], list[dict]]:
    """Generate edge-case texts, nulls in every column, duplicate rows and IDs, and duplicate or conflicting labels."""
    documents, labels = make_labelled_corpus(30)
    documents += [
        {"doc_id": 2**40 + i, "text": text, "lang": "aa"}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        {},
        {},
        documents[1],
        documents[1],
        documents[2] | {"doc_id": None},
        documents[3] | {"doc_id": -3},
    ]
    documents += [
        {"doc_id": doc_id, "text": generate_text(random.Random(seed))}
        for seed, doc_id in enumerate([4, None, None])
    ]
    labels += [
        {},
        {"doc_id": 1},
        labels[2],
        {"doc_id": 3, "quality": 0, "toxic": 1},
        {"quality": 1, "toxic": 1},
    ]
    labels += [
        {"doc_id": 2**40 + i, "quality": i % 2, "toxic": 0}
        for i in range(len(EDGE_CASE_TEXTS) + 1)
    ]
    return documents, labels


def write_corpus(
    output_dir: Path, documents: Sequence[dict], labels: Sequence[dict]
) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


def make_corpus_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from ``texts``. IDs default to a zero-based sequence."""
    texts = pa.array(texts, pa.string())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids or range(len(texts)), pa.int64()), "text": texts}
        )
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
