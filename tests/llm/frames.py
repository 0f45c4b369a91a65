"""Small tables that the tests of the text operators build."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=1):
    """A documents table with the given texts, numbered from ``first_id``."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
