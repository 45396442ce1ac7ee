"""Hashed term counts and their inverse document frequencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal
from linemill.functions.vectors import entries, active_indices
from linemill.sources.inline import create_local_dataframe

# Sentinel bucket added to every record, so the same aggregation also yields the record count.
_TOTAL_COUNT_BUCKET = -1


def hash_terms(df: DataFrame, terms_col: str, n_buckets: int) -> DataFrame:
    """Replace an array of terms with ``counts``, a sparse vector of term frequencies per bucket.

    A term's bucket is its MurmurHash3 modulo ``n_buckets``, so no vocabulary is built or broadcast.
    """
    hasher = HashingTF(inputCol=terms_col, outputCol="counts", numFeatures=n_buckets)
    return hasher.transform(df).drop(terms_col)


def with_bucket(df: DataFrame, term_col: str, n_buckets: int) -> DataFrame:
    """Add the ``bucket`` of a single term. SQL's ``hash`` is a variant with different results."""
    hashed = hash_terms(df.withColumn("_terms", F.array(term_col)), "_terms", n_buckets)
    return hashed.withColumn("bucket", active_indices("counts")[0]).drop("counts")


def explode_counts(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``counts`` into one ``(*keep_cols, bucket, tf)`` row per bucket in the record."""
    buckets = df.select(*keep_cols, F.inline(entries("counts")).alias("bucket", "tf"))
    return buckets.withColumn("tf", F.col("tf").cast("int"))


def inverse_document_frequency(n_records: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency, ``ln((n_records + 1) / (doc_freq + 1))``."""
    return F.ln((n_records + 1) / (doc_freq + 1))


def bucket_frequencies(df: DataFrame) -> DataFrame:
    """Compute ``(bucket, doc_freq)`` from ``counts``. Results for disjoint inputs can be summed."""
    buckets = F.array_append(active_indices("counts"), _TOTAL_COUNT_BUCKET)
    exploded = df.select(F.explode(buckets).alias("bucket"))
    return exploded.groupBy("bucket").agg(F.count("*").alias("doc_freq"))


def idf_table(frequencies: DataFrame, n_buckets: int) -> DataFrame:
    """Build ``(bucket, n_records, doc_freq, idf)`` per bucket from :func:`bucket_frequencies`."""
    freq_by_bucket = F.map_from_entries(F.collect_list(F.struct("bucket", "doc_freq")))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    freq_map = F.col("known")
    return (
        frequencies.agg(freq_by_bucket.alias("known"))
        .select(all_buckets.alias("bucket"), freq_map)
        .select(
            "bucket",
            F.zeroifnull(freq_map[_TOTAL_COUNT_BUCKET]).alias("n_records"),
            F.zeroifnull(freq_map[F.col("bucket")]).alias("doc_freq"),
        )
        .withColumn(
            "idf", inverse_document_frequency(F.col("n_records"), F.col("doc_freq"))
        )
    )


@dataclass(frozen=True)
class IdfModel:
    """The inverse document frequency of each bucket."""

    idf: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, n_buckets: int) -> IdfModel:
        """Fit the IDF weights on the vectors in ``counts``."""
        return cls.from_table(idf_table(bucket_frequencies(df), n_buckets))

    @classmethod
    def from_table(cls, table: DataFrame) -> IdfModel:
        """Load the weights from a table with one ``(bucket, idf)`` row for every bucket."""
        return cls(
            tuple(idf for _, idf in sorted(table.select("bucket", "idf").collect()))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a ``(bucket, idf)`` table; the inverse of :meth:`from_table`."""
        return create_local_dataframe(
            spark, enumerate(self.idf), "bucket int, idf double"
        )

    @property
    def n_buckets(self) -> int:
        return len(self.idf)

    def of_bucket(self, bucket: Column) -> Column:
        """Look up the IDF weight of a bucket."""
        return nested_literal(self.idf, "array<double>")[bucket]

    def rescale(self, df: DataFrame) -> DataFrame:
        """Replace ``counts`` with the sparse vector ``tfidf``, without normalisation."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="counts", outputCol="tfidf"
        )
        return scaler.transform(df).drop("counts")
