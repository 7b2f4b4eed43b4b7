"""Job that trains the word vectors other jobs use to embed descriptions."""

from pyspark.sql import DataFrame, SparkSession

from duecast.operators.embedding import TEXT_WIDTH
from duecast.operators.word_vectors import learn_word_vectors
from duecast.runtime import materialize
from duecast.sources.files import read_data
from duecast.sources.outputs import publish


def learn_words(
    spark: SparkSession, data: str, output: str, width: int = TEXT_WIDTH
) -> DataFrame:
    """Learn word vectors from all descriptions and write them as a (token, vector) table.

    The returned DataFrame also includes each token's ``occurrences``.
    """
    word_vectors = materialize(learn_word_vectors(read_data(spark, data), width=width))
    publish(word_vectors.select("token", "vector"), output)
    return word_vectors
