import pytest
from pyspark.sql.functions import lit

from spokeflow.llm.tables import read_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case tables with nulls in every column, duplicate rows and IDs, a very long text and extra columns."""
    # The email address is synthetic.
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        f"{prose(2)} Write to jo@example.org",
        f"{prose(3)} {prose('item', 30)}",
    ]
    docs = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs += [(20, prose(4), "xx", "a", 5)] * 2 + [
        (21, prose(n), "xx", "a", 5) for n in (5, 6)
    ]
    docs += [(None, prose(7), "xx", "b", 5), (None,) * 5]
    labels = [
        (0, 1, 0),
        (1, None, None),
        (None, 1, 1),
        (20, 1, 0),
        (20, 0, 0),
        (21, 1, 0),
        (99, 0, 1),
    ]
    items = [
        (1, prose("item", 30)),
        (1, prose("item", 30)),
        (None, prose("other", 20)),
        (2, None),
        (3, ""),
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows, schema in [
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
        ("benchmark", items, "item_id bigint, text string"),
    ]:
        df = spark.createDataFrame(rows, schema)
        extra_cols = {
            column: lit("extra")
            for column in [*CLASHING_COLUMNS, "text"]
            if column not in df.columns
        }
        df.withColumns(extra_cols).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir):
    return [
        read_table(spark, odd_dir, name)
        for name in ("documents", "labels", "benchmark")
    ]
