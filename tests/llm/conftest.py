from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def holed_dir(tmp_path_factory, sample_dir) -> str:
    """Sample corpus with nulls injected into every non-ID column, plus near-duplicates of its first documents."""
    data_dir = tmp_path_factory.mktemp("holed")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_table(os.path.join(sample_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        if name == "documents":
            rows += [
                row | {"doc_id": -1 - row["doc_id"], "text": row["text"] + " more"}
                for row in rows[:40]
            ]
        for i, column in enumerate(table.column_names[1:]):
            for row in rows[i * 7 :: 50]:
                row[column] = None
        pq.write_table(
            table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory, tiny_dir) -> str:
    """Directory with an empty copy of every corpus table."""
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(os.path.join(tiny_dir, f"{name}.parquet"))[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
