"""Token vector lookup and per-text summation, shared by scoring and pooling."""

import fcntl
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf

from cabinpulse.ml.arrays import split_tokens, to_lists, to_matrix
from cabinpulse.workers import cache_per_worker, distribute_table

_VALUES_PER_BATCH = 1 << 22


class _LocalTable:
    """A per-worker token index, with memory-mapped vectors shared by all workers on an executor."""

    def __init__(self, paths: list[str], width: int):
        files = [pq.ParquetFile(path) for path in paths]
        self._index = pd.Index(
            np.concatenate([file.read(["token"])["token"].to_numpy() for file in files])
        )
        dtype = files[0].schema_arrow.field("vector").type.value_type.to_pandas_dtype()
        mmap_path = f"{paths[0]}.matrix"
        with open(f"{mmap_path}.lock", "w") as lock_file:
            fcntl.flock(lock_file, fcntl.LOCK_EX)
            if not os.path.exists(mmap_path):
                with open(f"{mmap_path}.draft", "wb") as temp_file:
                    for batch in (
                        batch
                        for file in files
                        for batch in file.iter_batches(4096, columns=["vector"])
                    ):
                        temp_file.write(
                            to_matrix(batch["vector"], width).astype(dtype).tobytes()
                        )
                    temp_file.write(np.zeros(width, dtype).tobytes())
                os.rename(temp_file.name, mmap_path)
        self.vectors = np.asarray(np.memmap(mmap_path, dtype, "r")).reshape(-1, width)

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's row index in `vectors`. Unknown tokens map to -1, the trailing row of zeros."""
        encoded = tokens.dictionary_encode()
        return self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]


class TokenTable:
    """A lookup table that maps each distinct `token` to a fixed-length `vector`.

    Executors fetch the table as files and memory-map it regardless of size. Batch and streaming texts are therefore
    processed within their partitions, avoiding a shuffle or a skewed join on frequent words.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("token", "vector")
        stats = Observation()
        width = array_size("vector")
        get_paths = distribute_table(
            self.table.observe(
                stats, F.min(width).alias("shortest"), F.max(width).alias("longest")
            )
        )
        min_width = stats.get["shortest"]
        max_width = stats.get["longest"]
        if min_width != max_width:
            raise ValueError(
                f"the vectors have from {min_width} to {max_width} values, but must all be alike"
            )
        self.width: int = max_width or 1
        self._local: Callable[[], _LocalTable] = cache_per_worker(
            table.sparkSession,
            lambda width: _LocalTable(get_paths(), width),
            self.width,
        )

    def with_sums(self, df: DataFrame, max_tokens: int | None = None) -> DataFrame:
        """Add a `_sums` struct for `text`: token count (`tokens`), in-vocabulary count (`known`), vector sum (`total`).

        Every occurrence of a token is counted, and null text is treated as empty. Set `max_tokens` to truncate
        texts to a model's input limit.
        """
        get_table, width = self._local, self.width

        @arrow_udf("tokens int, known int, total array<double>")
        def sum_vectors(texts: pa.Array) -> pa.Array:
            tokens = split_tokens(texts)
            lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
            text_idx = np.repeat(np.arange(len(texts)), lengths)
            vector_idx = get_table().places(tokens.flatten())
            mask = vector_idx >= 0
            if max_tokens is not None:
                mask &= (
                    np.arange(len(text_idx)) - (np.cumsum(lengths) - lengths)[text_idx]
                    < max_tokens
                )
                lengths = np.minimum(lengths, max_tokens)
            text_idx = text_idx[mask]
            vector_idx = vector_idx[mask]
            sums = np.zeros((len(texts), width))
            step = 1 + _VALUES_PER_BATCH // width
            for start in range(0, len(vector_idx), step):
                rows, offsets = np.unique(
                    text_idx[start : start + step], return_index=True
                )
                sums[rows] += np.add.reduceat(
                    get_table().vectors[vector_idx[start : start + step]],
                    offsets,
                    dtype=float,
                )
            known_counts = np.bincount(text_idx, minlength=len(texts)).astype(np.int32)
            return pa.StructArray.from_arrays(
                [lengths, known_counts, to_lists(sums)], ["tokens", "known", "total"]
            )

        return df.withColumn("_sums", sum_vectors("text"))

    def entry_of(self, token: Column | str) -> Column:
        """Look up a token and return a struct of its `known` flag and `vector` (zeros if out of vocabulary)."""
        get_table = self._local

        @arrow_udf("known boolean, vector array<float>")
        def look_up_tokens(tokens: pa.Array) -> pa.Array:
            vector_idx = get_table().places(tokens)
            vectors = to_lists(get_table().vectors[vector_idx].astype(np.float32))
            return pa.StructArray.from_arrays(
                [vector_idx >= 0, vectors], ["known", "vector"]
            )

        return look_up_tokens(token)
