import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_definition():
    """The JSON text of a tokenizer in the folder that TOKENIZER_DIR names."""
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()
    return read


#: Texts made up for the tests: null, empty, odd white space and marks, special strings, one very long text.
ODD_TEXTS = [None, "", " ", "a  b   c \n\n d", "it's  's \t x <|endoftext|> q<|endoftext|>r a.b,c 'x' (a) .b", "日本 語 🙂 é ,é a≠b",
             "ÁB <|ENDOFTEXT|> Σ ΑΣ. İ \x1c a \x85 c", "...", "word " * 30_000, "Same text twice here.", "Same text twice here."]


@pytest.fixture()
def odd_documents(spark):
    """Odd texts with columns whose names clash with results."""
    rows = [(k, t, "x", None if k % 3 else "b", 1) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").withColumn("length", spark_lit())


def spark_lit():
    from pyspark.sql import functions as F

    return F.lit("clash")
