import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang, source)."""
    def make(*rows):
        full = [(*row, None, None)[:4] for row in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], COLUMNS)
    return make


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
