"""Corpus table loading and train/holdout splits for the labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from chargeatlas.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Target:
    """A label ``column`` split into ``folds``, one of which is held out from training."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels").filter(
            ~self.is_held_out()
        )
        return labels.select("doc_id", col(self.column).alias("label"))


QUALITY = Target("quality", folds=3, held_out_fold=1)
TOXIC = Target("toxic", folds=5, held_out_fold=0)
