"""The layered lakehouse: bronze, silver, gold and audit namespaces over shared storage.

Every write goes to a fresh folder under the table's storage directory.  Only when the
write has fully succeeded does the catalog entry move to it (``ALTER TABLE ... SET
LOCATION``), so a failed or interrupted write leaves the published table intact and a
rerun simply writes another folder.  Earlier folders are kept for rollback; ``unused_versions``
lists them, and removing them is left to the storage retention policy.

Tables that belong together are published as a group: one manifest file names the new version
of each, and writing that file is what publishes them all.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldleaf.runtime import RunContext, shared_folder

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

BUCKET = "__bucket"

LAYER_COMMENTS = {
    "bronze": "Bronze layer - raw extracts, loaded unchanged",
    "silver": "Silver layer - cleansed, conformed, one row per business key",
    "gold": "Gold layer - summaries that dashboards read",
    "audit": "Audit layer - validation log, removals and quarantine",
}


def table_identifier(name: str) -> str:
    """A safe single-part identifier; dots in a source name become underscores."""
    ident = name.replace(".", "_")
    if not _IDENT.match(ident):
        raise ValueError(f"not a valid table name: {name!r}")
    return ident


class Lakehouse:
    """Layer namespaces in the session catalog, with table data under ``storage_root``."""

    def __init__(self, spark: SparkSession, storage_root: str):
        self.spark = spark
        self.storage_root = storage_root.rstrip("/")

    @classmethod
    def for_landing(cls, spark: SparkSession, landing_root: str) -> "Lakehouse":
        """The lakehouse fed by one landing folder, stored under the session warehouse."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        digest = hashlib.sha1(landing_root.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse}/goldleaf-{digest}")

    # -- namespaces -----------------------------------------------------------------
    def ensure_layer(self, layer: str) -> None:
        """Create the layer's namespace, with its comment, when absent."""
        layer = table_identifier(layer)
        comment = LAYER_COMMENTS.get(layer, f"{layer} layer").replace("'", "")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} COMMENT '{comment}'")

    def qualified(self, layer: str, name: str) -> str:
        return f"{table_identifier(layer)}.{table_identifier(name)}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.storage_root}/{table_identifier(layer)}/{table_identifier(name)}"

    def location(self, layer: str, name: str) -> str | None:
        """Where the catalog's ``layer.name`` stores its data, or None when absent."""
        ident = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(ident):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'")
        found = rows.collect()
        return found[0]["data_type"] if found else None

    def exists(self, layer: str, name: str) -> bool:
        """This lakehouse has published ``layer.name``.

        Several lakehouses (one per landing folder) may share a session catalog; a table
        published by another one does not count.  A table published in an earlier session
        is found from its publish markers and registered again.
        """
        where = self.location(layer, name)
        if where is not None and _strip(where).startswith(_strip(self.storage_root)):
            return True
        return self._recover(layer, name)

    def _recover(self, layer: str, name: str) -> bool:
        markers = self._published_versions(layer, name)
        if not markers:
            return False
        self.ensure_layer(layer)
        ident = self.qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.catalog.createTable(ident, path=f"{self.table_dir(layer, name)}/{max(markers)}",
                                       source="parquet")
        return True

    def _published_versions(self, layer: str, name: str) -> set[str]:
        """Every version of a table that was ever published, alone or in a group."""
        table = f"{table_identifier(layer)}/{table_identifier(name)}"
        groups = [members[table] for members in self._manifests() if table in members]
        return {*_list_names(self.spark, f"{self.table_dir(layer, name)}/_published"), *groups}

    def _manifests(self) -> list[dict[str, str]]:
        """The committed group publishes, each as the version of every table in it."""
        folder = f"{self.storage_root}/_groups"
        if not any(name.endswith(".json") for name in _list_names(self.spark, folder)):
            return []
        lines = self.spark.read.text(folder, pathGlobFilter="*.json", wholetext=True).collect()
        return [json.loads(row.value) for row in lines]

    def read_or_empty(self, layer: str, name: str, empty: DataFrame) -> DataFrame:
        """The stored table, or ``empty`` when this lakehouse has not published it yet."""
        return self.read(layer, name) if self.exists(layer, name) else empty

    # -- reads ----------------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        """Read a stored layer table."""
        return self.spark.table(self.qualified(layer, name))

    # -- writes ---------------------------------------------------------------------
    def _publish(self, layer: str, name: str, path: str, schema=None) -> DataFrame:
        """Point ``layer.name`` at the fully written ``path`` and record the publish in a
        marker file (``_published/<version>``) that outlives the session catalog."""
        self._point(layer, name, path, schema)
        _touch(self.spark, f"{self.table_dir(layer, name)}/_published/{path.rsplit('/', 1)[-1]}")
        return self.read(layer, name)

    def _point(self, layer: str, name: str, path: str, schema=None) -> None:
        """Move the catalog entry in place when the columns are unchanged, else recreate it."""
        ident = self.qualified(layer, name)
        new_schema = schema if schema is not None else self.spark.read.parquet(path).schema
        if self.spark.catalog.tableExists(ident) and _columns(self.read(layer, name).schema) \
                == _columns(new_schema):
            self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
            self.spark.catalog.createTable(ident, path=path, source="parquet")
        self.spark.catalog.refreshTable(ident)

    def publish_group(self, staged: dict[tuple[str, str], str], run: RunContext | None = None) -> None:
        """Publish staged versions of several tables, ``(layer, name)`` to folder, all or none.

        The manifest is written last and appears by one rename.  If anything fails before that,
        the catalog entries moved so far go back; if the process dies instead, a new session
        finds no manifest and keeps every old version.
        """
        before = {table: self.location(*table) if self.exists(*table) else None for table in staged}
        moved: list[tuple[str, str]] = []
        try:
            for table, path in staged.items():
                moved.append(table)
                self._point(*table, path)
            members = {f"{table_identifier(layer)}/{table_identifier(name)}": path.rsplit("/", 1)[-1]
                       for (layer, name), path in staged.items()}
            self._write_manifest((run or RunContext()).tag, members)
        except BaseException:
            for table in moved:
                if before[table] is None:
                    self.retire_table(*table)
                else:
                    self._point(*table, before[table])
            raise

    def _write_manifest(self, tag: str, members: dict[str, str]) -> None:
        folder = f"{self.storage_root}/_groups"
        _make_folder(self.spark, folder)
        draft = f"{folder}/{tag}-{uuid.uuid4().hex}"
        _write_text(self.spark, f"{draft}.draft", json.dumps(members))
        _rename(self.spark, f"{draft}.draft", f"{draft}.json")

    def replace_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        run: RunContext | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Wholly replace ``layer.name`` with ``df`` and return the table as stored."""
        path = self.stage(df, layer, name, run, partition_by)
        return self._publish(layer, name, path, df.schema)

    def stage(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        run: RunContext | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new, not yet published version of ``layer.name``; returns its
        folder.  Readers of the table keep seeing the published version."""
        self.ensure_layer(layer)
        tag = (run or RunContext()).tag
        path = f"{self.table_dir(layer, name)}/v-{tag}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_staged(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(self, layer: str, name: str, path: str) -> DataFrame:
        """Make a staged version the published ``layer.name``."""
        return self._publish(layer, name, path)

    def replace_table_counted(
        self, df: DataFrame, layer: str, name: str, run: RunContext | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``replace_table`` and also report the written row count, in the same pass."""
        observation = Observation(f"rows_{table_identifier(name)}")
        table = self.replace_table(
            df.observe(observation, F.count(F.lit(1)).alias("rows")), layer, name, run
        )
        return table, int(observation.get["rows"])

    def appended_exists(self, layer: str, name: str) -> bool:
        """An append-only table of this lakehouse has data in storage (registering it in
        the session catalog when a new session has not seen it yet)."""
        if self.exists(layer, name):
            return True
        root = self.table_dir(layer, name)
        if not path_exists(self.spark, root):
            return False
        self.ensure_layer(layer)
        ident = self.qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.catalog.createTable(ident, path=root, source="parquet",
                                       recursiveFileLookup="true")
        return True

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append ``df`` to ``layer.name`` as one new folder of files; earlier rows stay.

        The table reads every committed folder under its directory.  Callers make an
        append idempotent by leaving out rows already present (see the audit log).
        """
        self.ensure_layer(layer)
        root = self.table_dir(layer, name)
        df.write.mode("errorifexists").parquet(f"{root}/append-{uuid.uuid4().hex}")
        self.appended_exists(layer, name)
        self.spark.catalog.refreshTable(self.qualified(layer, name))
        return self.read(layer, name)

    # -- bucketed upserts ------------------------------------------------------------------
    def upsert(
        self,
        incoming: DataFrame,
        layer: str,
        name: str,
        key: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        buckets: int = 64,
        run: RunContext | None = None,
        touched: list[int] | None = None,
    ) -> DataFrame:
        """Upsert ``incoming`` into ``layer.name``, a table split into ``buckets`` hash
        buckets of ``key``, rewriting only the buckets the batch touches (those of
        ``incoming``'s keys, or the ``touched`` bucket ids when given).

        ``merge(current, incoming)`` returns the new rows of the touched buckets from their
        current rows (read with partition pruning) and the incoming ones.  The merged
        buckets are written as a new version and each touched bucket's catalog partition
        is then pointed at it, so the cost of a batch follows the batch, not the table.
        A failure before the repointing leaves the table as it was; a failure between
        buckets leaves each bucket either old or new, never missing, and replaying the
        batch (merges are idempotent) completes it.  The bucket count is fixed when the
        table is made; another one is refused, since keys would move.  Returns the whole
        table without the bucket column.
        """
        stored = self._layout(layer, name)
        if stored and stored["buckets"] != buckets:
            raise ValueError(f"{layer}.{name} has {stored['buckets']} buckets, not {buckets}")
        run = run or RunContext()
        self.ensure_layer(layer)
        bucket = bucket_of(F.col(key), buckets)
        if touched is None:
            touched = bucket_ids(incoming, key, buckets)
        if not touched:
            return self.read(layer, name).drop(BUCKET) if self.bucketed_exists(layer, name) \
                else incoming.limit(0)
        exists = self.bucketed_exists(layer, name)
        current = (self.read(layer, name).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
                   if exists else incoming.limit(0))
        merged = merge(current, incoming).withColumn(BUCKET, bucket)
        version = f"{self.table_dir(layer, name)}/v-{run.tag}"
        # Rebalancing splits a large bucket over several tasks and files.
        merged.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(version)
        for b in touched:  # a bucket that lost its last row still needs a folder
            _make_folder(self.spark, f"{version}/{BUCKET}={b}")
        ident = self.qualified(layer, name)
        if not stored:
            layout = {"buckets": buckets, "schema": merged.drop(BUCKET).schema.jsonValue()}
            _write_text(self.spark, self._layout_path(layer, name), json.dumps(layout))
        if not exists:
            self._create_bucketed(ident, merged.drop(BUCKET).schema, version)
        self._point_buckets(ident, {b: f"{version}/{BUCKET}={b}" for b in touched})
        _write_text(self.spark, f"{self.table_dir(layer, name)}/_buckets/v-{run.tag}.txt",
                    ",".join(str(b) for b in touched))
        self.spark.catalog.refreshTable(ident)
        return self.read(layer, name).drop(BUCKET)

    def _create_bucketed(self, ident: str, schema, root: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {ident} ({columns}, {BUCKET} INT) USING parquet "
                       f"PARTITIONED BY ({BUCKET}) LOCATION '{root}'")

    def _point_buckets(self, ident: str, locations: dict[int, str]) -> None:
        """Point each bucket's catalog partition at its new folder.  Existing entries are
        moved in place, so a reader or a stopped run never meets a missing bucket."""
        known = {int(r[0].rpartition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()}
        for b in sorted(known & locations.keys()):
            self.spark.sql(f"ALTER TABLE {ident} PARTITION ({BUCKET}={b}) SET LOCATION '{locations[b]}'")
        adds = " ".join(f"PARTITION ({BUCKET}={b}) LOCATION '{p}'"
                        for b, p in locations.items() if b not in known)
        if adds:
            self.spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS {adds}")

    def _layout_path(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_layout/layout.json"

    def _layout(self, layer: str, name: str) -> dict | None:
        """The bucket count and schema that a bucketed table was made with."""
        path = self._layout_path(layer, name)
        if not path_exists(self.spark, path):
            return None
        return json.loads("".join(r.value for r in self.spark.read.text(path).collect()))

    def read_buckets(self, layer: str, name: str, touched: list[int], empty: DataFrame) -> DataFrame:
        """Rows of the given buckets only (partition pruning), or ``empty`` when the
        bucketed table does not exist yet."""
        if not touched or not self.bucketed_exists(layer, name):
            return empty
        return self.read(layer, name).where(F.col(BUCKET).isin(touched)).drop(BUCKET)

    def bucketed_exists(self, layer: str, name: str) -> bool:
        """This lakehouse has a bucketed ``layer.name``.  A new session rebuilds the
        catalog entry from the version markers (``_buckets/v-<tag>.txt``, each listing
        the buckets that version published): every bucket points at its latest version."""
        where = self.location(layer, name)
        if where is not None and _strip(where).startswith(_strip(self.storage_root)):
            return True
        table_dir = self.table_dir(layer, name)
        if not path_exists(self.spark, f"{table_dir}/_buckets"):
            return False
        latest = self._bucket_versions(layer, name)
        if not latest:
            return False
        some_version = next(iter(latest.values()))
        schema = StructType.fromJson(self._layout(layer, name)["schema"])
        ident = self.qualified(layer, name)
        self.ensure_layer(layer)
        self._create_bucketed(ident, schema, f"{table_dir}/{some_version}")
        self._point_buckets(ident, {b: f"{table_dir}/{version}/{BUCKET}={b}"
                                    for b, version in latest.items()})
        self.spark.catalog.refreshTable(ident)
        return True

    def _bucket_versions(self, layer: str, name: str) -> dict[int, str]:
        """The latest version of each bucket of a bucketed table, from its version markers."""
        markers = (
            self.spark.read.text(f"{self.table_dir(layer, name)}/_buckets")
            .select(F.regexp_extract(F.input_file_name(), r"(v-[^/]+)\.txt$", 1).alias("version"),
                    F.explode(F.split("value", ",")).alias("bucket"))
            .groupBy(F.col("bucket").cast("int").alias("bucket")).agg(F.max("version").alias("version"))
            .collect()
        )
        return {r["bucket"]: r["version"] for r in markers}

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once and read it back from shared storage.

        For a job that consumes the same intermediate result several times (silver feeding
        checks, summaries and reconciliations), this replaces recomputation in every
        branch with one columnar write and cheap pruned reads.  It also cuts the lineage,
        so a lost executor costs a re-read, not a recompute from the landing files.  The
        data goes under ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder),
        or under this lakehouse's storage when the session names none.
        """
        base = shared_folder(self.spark, f"{self.storage_root}/_scratch")
        path = f"{base}/goldleaf/{table_identifier(name)}-{RunContext().tag}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def unused_versions(self) -> DataFrame:
        """Stored table versions that no published table uses: ``layer, table_name, version,
        reason, row_count, bytes``.  Nothing is deleted.

        A version was ``replaced`` if it was ever published, else its write or its publish
        stopped and it is ``unfinished``.  A version of which a bucketed table still uses any
        bucket is in use.  Rows are counted from the Parquet footers of all versions at once.
        """
        found = []
        for layer in _list_names(self.spark, self.storage_root):
            if not layer.startswith("_"):
                for name in _list_names(self.spark, f"{self.storage_root}/{layer}"):
                    found += self._unused_of(layer, name)
        listed = self.spark.createDataFrame(
            found, "layer string, table_name string, version string, reason string, bytes bigint")
        paths = [f"{self.table_dir(layer, name)}/{version}" for layer, name, version, _, size in found if size]
        if not paths:
            return listed.select("layer", "table_name", "version", "reason",
                                 F.lit(0).cast("bigint").alias("row_count"), "bytes")
        rows = self.spark.read.schema("__none int").option("recursiveFileLookup", "true").parquet(*paths)
        # Counted per file first, so that a path is taken apart once a file and not once a row.
        files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
        place = F.regexp_extract("file", r"/([^/]+)/([^/]+)/(v-[^/]+)/(?:[^/]+=[^/]+/)*[^/]+$", 0)
        parts = F.split(place, "/")
        counts = files.select(parts[1].alias("layer"), parts[2].alias("table_name"), parts[3].alias("version"),
                              F.lit(None).cast("string").alias("reason"), F.lit(0).cast("bigint").alias("bytes"),
                              F.col("rows").alias("row_count"))
        # Added up, not joined: a join's filter on these names would go down to the single rows.
        return listed.withColumn("row_count", F.lit(0).cast("bigint")).unionByName(counts) \
            .groupBy("layer", "table_name", "version").agg(
                F.max("reason").alias("reason"), F.sum("row_count").alias("row_count"), F.max("bytes").alias("bytes")) \
            .select("layer", "table_name", "version", "reason", "row_count", "bytes")

    def _unused_of(self, layer: str, name: str) -> list[tuple[str, str, str, str, int]]:
        folder = self.table_dir(layer, name)
        versions = [v for v in _list_names(self.spark, folder) if v.startswith("v-")]
        if not versions:
            return []
        if self._layout(layer, name):
            used = set(self._bucket_versions(layer, name).values())
            published = {m.removesuffix(".txt") for m in _list_names(self.spark, f"{folder}/_buckets")}
        else:
            # Versions are named by the time of their run, so the latest published is current.
            published = self._published_versions(layer, name)
            used = {max(published)} if published else set()
            where = self.location(layer, name)
            if where is not None and _strip(where).startswith(f"{_strip(folder)}/"):
                used = {where.rstrip("/").rsplit("/", 1)[-1]}
        return [(layer, name, v, "replaced" if v in published else "unfinished",
                 _size(self.spark, f"{folder}/{v}")) for v in versions if v not in used]

    def retire_table(self, layer: str, name: str) -> None:
        """Drop a superseded table from the catalog; does nothing when it is absent.

        The table is external, so its files stay in storage.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")


def bucket_of(column, buckets: int):
    """The hash bucket (0 .. buckets-1) of a key column."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def bucket_ids(df: DataFrame, key: str, buckets: int) -> list[int]:
    """The distinct buckets of ``df``'s keys: at most ``buckets`` small integers."""
    return sorted(r[0] for r in df.select(bucket_of(F.col(key), buckets).alias("b")).distinct().collect())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def _columns(schema) -> list[tuple[str, str]]:
    """Names and types of a schema, ignoring nullability (Parquet reads back nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _strip(path: str) -> str:
    return path.replace("file:", "").rstrip("/")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _touch(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = _filesystem(spark, path)
    fs.createNewFile(hadoop_path)


def _make_folder(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = _filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    hadoop_path, fs = _filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.rename(hadoop_path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def _size(spark: SparkSession, path: str) -> int:
    """The bytes of all files under ``path``."""
    hadoop_path, fs = _filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
