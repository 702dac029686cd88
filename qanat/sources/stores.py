"""Stored tables: chunks (insert-if-absent, settings guard, merge by document), blobs.

A table is a folder of versions ``v000001``, ``v000002``, ... each a Parquet
dataset. Appends go into the current version; a merge writes a complete new
version next to it and then records it in the table's commit log, so readers
of the old one are never disturbed and a failed merge leaves the current
version as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qanat import schemas
from qanat.functions.filters import possible_matches
from qanat.session import work_dir


def _read_json(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A small JSON table written by this module, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return None


def _saved(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a folder of their own."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table kept as numbered versions under one folder.

    A small commit log (``_log``, JSON) lists the versions that were written
    completely; the highest one is current.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def _current_version(self) -> int | None:
        log = _read_json(self.spark, f"{self.path}/_log", "version int")
        return None if log is None else log.agg(F.max("version")).first()[0]

    def _commit(self, version: int) -> None:
        (self.spark.createDataFrame([(version,)], "version int").coalesce(1)
         .write.mode("append").json(f"{self.path}/_log"))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def current_path(self) -> str | None:
        v = self._current_version()
        return None if v is None else self._version_path(v)

    def read(self) -> DataFrame:
        cur = self.current_path()
        if cur is None:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(cur)
        return df.select(*[f.name for f in self.schema.fields])

    def _writer(self, df: DataFrame, mode: str):
        w = df.select(*[f.name for f in self.schema.fields]).write.mode(mode)
        return w.partitionBy(*self.partition_by) if self.partition_by else w

    def append(self, df: DataFrame) -> None:
        v = self._current_version()
        if v is None:
            self._writer(df, "overwrite").parquet(self._version_path(1))
            self._commit(1)
        else:
            self._writer(df, "append").parquet(self._version_path(v))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new complete version, then make it current."""
        v = (self._current_version() or 0) + 1
        self._writer(df, "overwrite").parquet(self._version_path(v))
        self._commit(v)


@dataclass
class AppendResult:
    accepted: bool
    rows_added: int


class ChunkTable(VersionedTable):
    """The chunk table: chunk rows partitioned by language, with its window settings.

    The settings (window size and overlap) are recorded when the table is
    first written. Chunks made with other settings are refused, because
    chunk ids do not encode the settings and mixed windows would silently
    coexist under one id scheme.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.CHUNKS, partition_by=["language"])

    @property
    def _settings_path(self) -> str:
        return f"{self.path}/_settings"

    def settings(self) -> dict | None:
        df = _read_json(self.spark, self._settings_path, "size int, overlap int")
        row = None if df is None else df.first()
        return None if row is None else {"size": row["size"], "overlap": row["overlap"]}

    def append_new(self, chunks: DataFrame, size: int, overlap: int, unique: bool = False,
                   stored: bool = False) -> AppendResult:
        """Insert-if-absent on chunk_id. Stored rows are never updated.

        With ``unique``, the caller vouches that no chunk_id repeats in ``chunks``. A
        first load then moves no chunk text. With ``stored``, ``chunks`` come from storage
        and are read again where needed; others are written to a folder first.

        Returns whether the settings matched and how many rows were added.
        A repeated or resumed load adds only ids that are still missing.
        """
        wanted = {"size": int(size), "overlap": int(overlap)}
        recorded = self.settings()
        if recorded is not None and recorded != wanted:
            return AppendResult(False, 0)
        if recorded is None:
            (self.spark.createDataFrame([(wanted["size"], wanted["overlap"])], "size int, overlap int")
             .coalesce(1).write.mode("overwrite").json(self._settings_path))
        first_load = self.current_path() is None
        if not (unique and first_load):
            chunks = self._absent(chunks if stored else _saved(chunks, "incoming-chunks"), first_load)
            if chunks is None:
                return AppendResult(True, 0)
        obs = Observation("chunks_added")
        self.append(chunks.observe(obs, F.count(F.lit(1)).alias("n")))
        return AppendResult(True, int(obs.get["n"]))

    def _absent(self, chunks: DataFrame, first_load: bool) -> DataFrame | None:
        """One row for each chunk_id that the table lacks; None if a later load has none.

        Ids are compared on their own, so the text of chunks that are there already is not read.
        """
        ids = chunks.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n"))
        if not first_load:
            ids = ids.join(self.read().select("chunk_id"), "chunk_id", "left_anti")
        ids = _saved(ids, "new-chunk-ids")
        new = ids.agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows")).first()
        if not new.ids:
            return chunks if first_load else None
        if new.rows < chunks.count():
            chunks = possible_matches(chunks, ids, "chunk_id").join(
                ids.select(F.col("chunk_id").alias("_new")), F.col("chunk_id").eqNullSafe(F.col("_new")), "left_semi")
        if new.rows > new.ids:
            first = F.row_number().over(Window.partitionBy("chunk_id").orderBy("chunk_id"))
            chunks = chunks.withColumn("_n", first).filter(F.col("_n") == 1).drop("_n")
        return chunks

    def replace_documents(self, current: DataFrame) -> int:
        """Merge by document: replace the chunks of every document whose chunks changed.

        A document changed when any chunk_id is on one side only or has other
        text. Its stored chunks are all dropped and its current ones written;
        unchanged documents are copied as they are. Returns the number of
        documents replaced.
        """
        stored, current = self.read(), _saved(current, "current-chunks")
        # Digests are compared, so that the text stays where it is.
        s = stored.select("chunk_id", F.col("doc_id").alias("s_doc"), F.sha2("text", 256).alias("s_text"))
        c = current.select("chunk_id", F.col("doc_id").alias("c_doc"), F.sha2("text", 256).alias("c_text"))
        diff = (s.join(c, "chunk_id", "full")
                .filter(~F.col("s_text").eqNullSafe(F.col("c_text")))
                .select(F.coalesce("s_doc", "c_doc").alias("doc_id")).distinct())
        diff = _saved(diff, "changed-documents")
        n_changed = diff.count()
        if n_changed == 0:
            return 0
        keep = stored.join(diff, "doc_id", "left_anti")
        new = current.join(diff, "doc_id", "left_semi")
        self.replace(keep.unionByName(new))
        return n_changed


class BlobStore(VersionedTable):
    """Document bytes by storage path, partitioned by category folder.

    Bytes live in a Parquet column rather than one file per document, so a
    lookup is a join and empty files or names starting with '.' or '_' are
    kept like any other.
    """

    SCHEMA = T.StructType([
        T.StructField("filepath", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("category", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, partition_by=["category"])

    def put(self, blobs: DataFrame, unique: bool = False) -> None:
        """Store (filepath, content, category) rows for paths not stored yet; first write wins.

        With ``unique``, the caller vouches that no path repeats in ``blobs``. A first
        load then moves no bytes.
        """
        fresh = blobs if unique else blobs.dropDuplicates(["filepath"])
        if self.current_path() is not None:
            fresh = fresh.join(self.read().select("filepath"), "filepath", "left_anti")
        self.append(fresh)

    def lookup(self, catalog: DataFrame) -> DataFrame:
        """Each catalog row with its stored file: id, filepath, found, size_bytes, sha256."""
        files = self.read().select("filepath", F.lit(True).alias("found"),
                                   F.octet_length("content").cast("long").alias("size_bytes"),
                                   F.sha2("content", 256).alias("sha256"))
        j = catalog.select("id", "filepath").join(files, "filepath", "left")
        return j.select("id", "filepath", F.coalesce("found", F.lit(False)).alias("found"),
                        "size_bytes", "sha256")

