import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from ``{doc_id: text}`` or ``(doc_id, text)`` pairs; the rest is filled in."""

    def build(rows, extra=False):
        pairs = list(rows.items() if isinstance(rows, dict) else rows)
        df = spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in pairs], DOCUMENTS)
        if extra:  # names that the operators use for columns of their own
            df = df.selectExpr("*", "1 AS n", "'x' AS digest", "2 AS tokens", "'y' AS spans", "0 AS line_no")
        return df

    return build
