import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])

# Invented texts; the odd ones hold special-token strings, a zero byte and other control characters.
TEXTS = ["red car " * 900, "blue truck, 12.5 km!", "", None, "  \n\t ", "a<|endoftext|>b <|endoftext|> x\x00y \x1c z",
         "Čítať ΣΑΣ ﬁ e\u0301 naïve 漢字　テスト", "one two three " * 4000, "blue truck, 12.5 km!"]


@pytest.fixture(scope="session")
def odd_texts():
    return TEXTS


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def vocabulary():
    from lotwise.llm.queries import word_vocabulary
    return word_vocabulary(os.environ["TOKENIZER_DIR"])
