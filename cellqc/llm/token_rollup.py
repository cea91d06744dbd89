"""Token counts kept by deltas.

Totals of documents and tokens by source, language and tokenizer version are
maintained, not recounted: a batch brings signed rows (an insert adds a
document's count, a delete takes it away, a revision does both), which are summed
by key and added to the stored totals. Each batch is committed once: its totals
are written to a folder of their own, named after the batch and its number in
the sequence, and count from the moment the writer's success file is there. A
batch that is applied again changes nothing; one that stopped halfway is written
anew.

Sources and languages may be null and then form a key of their own. Keys whose
documents and tokens are back at zero leave the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that replace ``before`` by ``after``, both with the key columns and ``tokens``.

    Only ``after``: inserts. Only ``before``: deletes. Both: revised counts.
    """
    signed = [
        df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).cast("long").alias("tokens"))
        for df, sign in ((before, -1), (after, 1))
        if df is not None
    ]
    return signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])


class TokenRollup:
    """Totals under ``folder``, on storage that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _committed(self) -> list[tuple[int, str]]:
        """Number and id of each committed batch, oldest first."""
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs
        path = hadoop.Path(f"{self._folder}/*/_SUCCESS")
        found = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        names = [status.getPath().getParent().getName() for status in found]
        return sorted((int(number), batch) for number, _, batch in (name.partition("-") for name in names))

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` after the last committed batch."""
        done = self._committed()
        if not done:
            return self._spark.createDataFrame([], SCHEMA)
        return self._spark.read.schema(SCHEMA).parquet(f"{self._folder}/{done[-1][0]:08d}-{done[-1][1]}")

    def apply(self, batch_id: str, signed: DataFrame) -> bool:
        """Add a batch of signed rows to the totals; False if the batch was committed before."""
        done = self._committed()
        if batch_id in {batch for _, batch in done}:
            return False
        summed = self.totals().unionAll(signed.select(*KEYS, "documents", "tokens")).groupBy(*KEYS)
        merged = summed.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        number = done[-1][0] + 1 if done else 0
        merged.where("documents != 0 or tokens != 0").write.mode("overwrite").parquet(f"{self._folder}/{number:08d}-{batch_id}")
        return True
