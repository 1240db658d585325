import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text, write_tables


@pytest.fixture(scope="session")
def odd_documents(tiny_tables):
    """Return the smallest documents table plus synthetic edge-case rows, shuffled and with unique IDs."""
    shared_text = random_text(1, 60)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two  words",
        "two\nWORDS ",
        "it's they'LL we've\n\n  x   y\x1c\x85 z  ",
        "ΟΔΟΣ Σ. é ́ İstanbul 你好，世界 😀😀 ١٢٣ ½ \x00",
        "a<|endoftext|> b <|startoftext|>.",
        "a" * 3000,
        "ab " * 500,
        "".join(random_text(2, 150).split()),
        f"{random_text(3, 30)} {shared_text} {random_text(4, 30)}",
        f"{random_text(5, 9)} {shared_text}",
        shared_text + shared_text,
        shared_text.replace(" ", "  "),
        random_text(6, 30_000),
    ]
    edge_cases = [
        (10_000 + 3 * n, text, None, [None, "src1", "Ω"][n % 3], None)
        for n, text in enumerate(texts)
    ]
    edge_cases.append((-5, shared_text, "en", "", 1))
    base_table = pq.read_table(f"{tiny_tables}/documents.parquet")
    rows = base_table.to_pylist() + [
        dict(zip(base_table.column_names, row)) for row in edge_cases
    ]
    return random.Random(0).sample(rows, len(rows))


@pytest.fixture(scope="session")
def texts(odd_documents):
    """Map each document ID to its text in ascending ID order, replacing nulls with empty strings."""
    return dict(sorted((row["doc_id"], row["text"] or "") for row in odd_documents))


@pytest.fixture(scope="session")
def corpus(odd_documents, tiny_tables, tmp_path_factory):
    labels = pq.read_table(f"{tiny_tables}/labels.parquet").to_pylist()
    return write_tables(tmp_path_factory.mktemp("corpus"), odd_documents, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [], [])
