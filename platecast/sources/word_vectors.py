"""Loader for pretrained word vectors in the word2vec text format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, rtrim, size, split

from platecast.functions.arrays import l2_norm
from platecast.sources.workspace import Workspace

_HEADER_PATTERN = r"\A[0-9]+ [0-9]+ ?\z"


def load_vector_text(workspace: Workspace, path: str) -> DataFrame:
    """Load a vector file, or a directory of part files, into ``word_vectors``: ``word``, ``vector`` and ``norm``.

    A header line gives the word count and dimension; every other line has a word and its vector values, separated by
    single spaces. The written table is validated against the header and is not committed if validation fails.
    """
    spark = workspace.spark
    lines = spark.read.text(path)
    is_header = col("value").rlike(_HEADER_PATTERN)
    headers = lines.where(is_header).take(2)
    if len(headers) != 1:
        raise ValueError(f"{path} must have exactly one header line")
    n_words, dimension = map(int, headers[0].value.split())

    fields = lines.where(~is_header).select(
        split(rtrim("value"), " ", 2).alias("fields")
    )
    vector_col = split(get("fields", 1), " ").try_cast("array<float>")
    vectors = fields.select(get("fields", 0).alias("word"), vector_col.alias("vector"))
    vectors = vectors.withColumn("norm", l2_norm("vector"))

    def write_and_validate(output_path: str) -> None:
        vectors.write.parquet(output_path)
        is_valid = (size("vector") == dimension) & col("norm").isNotNull()
        n_rows, n_valid = (
            spark.read.schema(vectors.schema)
            .parquet(output_path)
            .agg(count("*"), count_if(is_valid))
            .first()
        )
        if not n_rows == n_valid == n_words:
            raise ValueError(
                f"{path} declares {n_words} words of {dimension} numbers; {n_valid} of its {n_rows} are such"
            )

    return spark.read.schema(vectors.schema).parquet(
        workspace.write("word_vectors", write_and_validate)
    )
