"""Pipeline stages that convert `text` to `features`. Each stage is persisted with its pipeline, including its data."""

import json
from abc import abstractmethod
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.feature import RegexTokenizer, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabinpulse.functions.text import TOKEN_PATTERN
from cabinpulse.ml.embeddings import mean_pool, sentence_embeddings
from cabinpulse.ml.subwords import SpecialIds, make_tokenizer
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.ml.transformer import Model, OnnxModel
from cabinpulse.sources.files import Folder


def document_assembler() -> SQLTransformer:
    """Create a stage that adds the non-null `document` column required by downstream stages."""
    return SQLTransformer(
        statement="SELECT *, coalesce(text, '') AS document FROM __THIS__"
    )


def word_tokenizer() -> RegexTokenizer:
    """Create a stage that splits `document` into `tokens`."""
    return RegexTokenizer(
        inputCol="document",
        outputCol="tokens",
        pattern=TOKEN_PATTERN,
        gaps=False,
        toLowercase=False,
    )


class Pooler(Transformer, MLWritable, MLReadable):
    """Base stage that mean-pools the token embeddings of `text` into a `features` vector of dimension `width`."""

    width: int

    @abstractmethod
    def with_embedding(self, df: DataFrame) -> DataFrame:
        """Add the mean-pooled vector as the array column `embedding`."""

    @abstractmethod
    def save_data(self, folder: Folder) -> None:
        """Write the pretrained data that the stage needs."""

    @classmethod
    @abstractmethod
    def load_data(cls, spark: SparkSession, folder: Folder) -> Self:
        """Load the stage from the data written by `save_data`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = array_to_vector("embedding").alias("features")
        return self.with_embedding(dataset).select(*dataset.columns, features)

    def write(self) -> MLWriter:
        return _PoolerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PoolerReader(cls)


class _PoolerWriter(MLWriter):
    def __init__(self, pooler: Pooler):
        super().__init__()
        self._pooler = pooler

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._pooler, path, self.sparkSession)
        self._pooler.save_data(Folder(self.sparkSession, path))


class _PoolerReader(MLReader):
    def __init__(self, pooler_class: type[Pooler]):
        super().__init__()
        self._pooler_class = pooler_class

    def load(self, path: str) -> Pooler:
        return self._pooler_class.load_data(
            self.sparkSession, Folder(self.sparkSession, path)
        )


class WordVectorPooler(Pooler):
    """Mean-pools static word embeddings."""

    def __init__(self, vectors: TokenTable):
        super().__init__()
        self.width = vectors.width
        self._vectors = vectors

    def with_embedding(self, df: DataFrame) -> DataFrame:
        return sentence_embeddings(df, self._vectors)

    def save_data(self, folder: Folder) -> None:
        self._vectors.table.write.parquet(folder.path("vectors"))

    @classmethod
    def load_data(cls, spark: SparkSession, folder: Folder) -> Self:
        return cls(TokenTable(spark.read.parquet(folder.path("vectors"))))


class ContextPooler(Pooler):
    """Mean-pools contextual token embeddings from an encoder. Saving requires the encoder to be an `OnnxModel`."""

    def __init__(
        self,
        spark: SparkSession,
        encoder: Model,
        vocabulary: DataFrame | str,
        special_ids: SpecialIds | None = None,
    ):
        super().__init__()
        self._encoder = encoder
        self._vocabulary = vocabulary
        self._tokenizer = make_tokenizer(vocabulary, special_ids)
        probe_df = spark.range(1, numPartitions=1).select(lit("word").alias("text"))
        self.width = len(self.with_embedding(probe_df).first()["embedding"])

    def with_embedding(self, df: DataFrame) -> DataFrame:
        return mean_pool(df, self._encoder, self._tokenizer)

    def save_data(self, folder: Folder) -> None:
        folder.copy_from(self._encoder.path, "encoder.onnx")
        folder.write_bytes(
            "special_ids.json", json.dumps(self._tokenizer.special._asdict()).encode()
        )
        if isinstance(self._vocabulary, str):
            folder.write_bytes("tokenizer.json", self._vocabulary.encode())
        else:
            self._vocabulary.write.parquet(folder.path("subwords"))

    @classmethod
    def load_data(cls, spark: SparkSession, folder: Folder) -> Self:
        encoder = OnnxModel(spark, folder.path("encoder.onnx"))
        special_ids = SpecialIds(**json.loads(folder.read_bytes("special_ids.json")))
        if folder.exists("tokenizer.json"):
            return cls(
                spark,
                encoder,
                folder.read_bytes("tokenizer.json").decode(),
                special_ids,
            )
        return cls(
            spark, encoder, spark.read.parquet(folder.path("subwords")), special_ids
        )
