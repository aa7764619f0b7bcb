"""Parquet tables with a declared schema that support appends and atomic overwrites.

A table is a folder of ``version=`` subfolders plus a small definition file that lists the active ones.
An overwrite is written alongside the old data and is committed by publishing a new definition.
Readers therefore never see a partial overwrite, an interrupted job loses no data, and no files are ever
deleted. Assumes a single writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, count, expr, spark_partition_id, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake import schemas
from tremorlake.operators.joins import Lookup, null_safe_join, null_safe_anti_join
from tremorlake.operators.keyed import skip_existing
from tremorlake.operators.quality import ContractError, check_contract, enforce_contract
from tremorlake.sources.files import SharedPath

# With this many rows per task, a partition's files are large enough to write without a rebalance.
MIN_ROWS_PER_FILE = 10_000


class _TableDefinition(NamedTuple):
    number: int
    schema: StructType
    # Paths relative to the table root: the folder that receives appends, and older partition folders still in use.
    folder: str
    inherited: list[str]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Every write must match ``schema`` exactly.

    ``schema`` may evolve between runs: new columns are added to the table and read as null for
    existing rows, and omitted columns are retained. Partition columns must be non-null integers
    or dates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self._definition() is not None

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table does not exist yet."""
        definition = self._definition()
        if definition is None:
            return create_empty_df(self.spark, self.schema)
        folders = [
            f"{self.path}/{folder}"
            for folder in (definition.folder, *definition.inherited)
        ]
        reader = self.spark.read.schema(definition.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*definition.schema.names)

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number written."""
        return self._write(
            self._gathered(enforce_contract(rows, self.schema)),
            self._definition_for_writing().folder,
        )

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], among: Column | str = "true"
    ) -> int:
        """Append the rows whose key is not already in the table, making replays and retries idempotent.

        ``among`` filters the existing rows to check; the caller must ensure it covers all possible matches.
        """
        return self.append(skip_existing(rows, self.read().where(among), keys))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, resetting its schema to the declared columns."""
        return self._replace(
            self._gathered(enforce_contract(rows, self.schema)), inherited=[]
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], removed: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key, treating rows that match ``removed`` as deletes."""
        self.replace_keys(
            rows.select(*keys), rows if removed is None else rows.where(~removed)
        )

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Atomically delete the existing rows that match ``keys_df`` (null-safe) and insert ``rows``.

        Only partitions with deletes or inserts are rewritten. Stale rows are identified from their keys
        alone, which avoids shuffling the unchanged rows for a join. ``rows`` is evaluated several times.
        """
        rows = enforce_contract(rows, self.schema)
        existing_df = self.read()
        key_cols = keys_df.columns
        partition_path = expr(_folder_name_sql(self.partition_by))
        folder_col = partition_path.alias("_folder")
        stale_keys = Lookup.of(
            null_safe_join(
                existing_df.select(*key_cols, folder_col),
                keys_df,
                key_cols,
                "left_semi",
            )
        )
        insert_counts_df = (
            rows.select(folder_col, spark_partition_id().alias("task"))
            .groupBy("_folder", "task")
            .count()
        )
        changes_df = insert_counts_df.unionByName(
            stale_keys.rows.select("_folder"), allowMissingColumns=True
        )
        # Collects one entry per partition folder, regardless of the row count.
        affected_partitions = dict(
            changes_df.groupBy("_folder").agg(zeroifnull(avg("count"))).collect()
        )
        if affected_partitions:
            unchanged_df = null_safe_anti_join(
                existing_df.where(partition_path.isin(*affected_partitions)),
                stale_keys,
                key_cols,
            )
            merged_df = unchanged_df.unionByName(rows, allowMissingColumns=True)
            large_partitions = [
                name
                for name, rows_per_task in affected_partitions.items()
                if rows_per_task >= MIN_ROWS_PER_FILE
            ]
            inherited = [
                folder
                for folder in self._partition_folders()
                if folder.partition("/")[2] not in affected_partitions
            ]
            self._replace(self._gathered(merged_df, large_partitions), inherited)

    def register(self, namespace: str, name: str) -> str:
        """Register the namespace and table in the catalog, and return the name of a view over the current rows.

        Call it again after writing to refresh the catalog with new partitions, columns and versions.
        """
        definition = self._definition_for_writing()
        sql = self.spark.sql
        versions_table = f"{namespace}.{name}_versions"
        partition_cols = ["version", *self.partition_by]
        location = SharedPath(self.spark, self.path).uri()
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION '{posixpath.dirname(location)}'"
        )
        sql(
            f"""CREATE TABLE IF NOT EXISTS {versions_table} ({definition.schema.toDDL()}, version STRING)
            USING parquet PARTITIONED BY ({", ".join(partition_cols)}) LOCATION '{location}'"""
        )
        catalog_cols = self.spark.table(versions_table).columns
        if new_fields := [
            field for field in definition.schema if field.name not in catalog_cols
        ]:
            sql(
                f"ALTER TABLE {versions_table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.catalog.recoverPartitions(versions_table)
        active_folders_sql = ", ".join(
            f"'{folder}'" for folder in (definition.folder, *definition.inherited)
        )
        sql(
            f"""CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {", ".join(definition.schema.names)} FROM {versions_table}
            WHERE {_folder_name_sql(["version"])} IN ({active_folders_sql}) OR {_folder_name_sql(partition_cols)} IN ({active_folders_sql})"""
        )
        return f"{namespace}.{name}"

    def superseded_folders(self) -> list[str]:
        """Return the folders that the table no longer references, so that its owner can expire them."""
        active_folders = set(self._partition_folders())
        return [
            f"{self.path}/{folder}"
            for folder in self._folders_in("version=*")
            if folder not in active_folders
        ]

    def _replace(self, rows: DataFrame, inherited: list[str]) -> int:
        previous_definition = self._definition()
        version = 0 if previous_definition is None else previous_definition.number + 1
        definition = _TableDefinition(
            version,
            schemas.struct(rows.schema),
            _unique_folder_name(version),
            inherited,
        )
        row_count = self._write(rows, definition.folder)
        self._publish(definition)
        return row_count

    def _gathered(
        self, rows: DataFrame, large_partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Rebalance by partition to avoid small files and split skewed partitions, skipping ``large_partitions``."""
        if not self.partition_by:
            return rows
        if not large_partitions:
            return rows.hint("rebalance", *self.partition_by)
        in_large_partition = expr(_folder_name_sql(self.partition_by)).isin(
            *large_partitions
        )
        return rows.where(in_large_partition).union(
            self._gathered(rows.where(~in_large_partition))
        )

    def _write(self, rows: DataFrame, folder: str) -> int:
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        )
        writer.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{folder}", compression="zstd"
        )
        return observation.get["rows"]

    def _definition(self) -> _TableDefinition | None:
        latest_path = SharedPath(
            self.spark, f"{self.path}/_definitions/*.json"
        ).last_match()
        if latest_path is None:
            return None
        metadata = json.loads(SharedPath(self.spark, latest_path).read_text())
        return _TableDefinition(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _definition_for_writing(self) -> _TableDefinition:
        definition = self._definition()
        if definition is None:
            return self._publish(
                _TableDefinition(
                    0, schemas.struct(self.schema), _unique_folder_name(0), []
                )
            )
        merged_schema = schemas.struct(definition.schema, self.schema)
        if merged_schema == definition.schema:
            return definition
        mismatches = check_contract(
            create_empty_df(self.spark, self.schema), definition.schema
        )
        if type_mismatches := [
            mismatch for mismatch in mismatches if mismatch.problem == "wrong_type"
        ]:
            raise ContractError(type_mismatches)
        return self._publish(
            definition._replace(number=definition.number + 1, schema=merged_schema)
        )

    def _publish(self, definition: _TableDefinition) -> _TableDefinition:
        SharedPath(self.spark, f"{self.path}/{definition.folder}").make_folder()
        definition_json = json.dumps(
            definition._asdict() | {"schema": definition.schema.jsonValue()}
        )
        SharedPath(
            self.spark, f"{self.path}/_definitions/{definition.number:09d}.json"
        ).create_text(definition_json)
        return definition

    def _partition_folders(self) -> list[str]:
        definition = self._definition()
        return (
            []
            if definition is None
            else [*definition.inherited, *self._folders_in(definition.folder)]
        )

    def _folders_in(self, version_glob: str) -> list[str]:
        segments = [version_glob, *(f"{name}=*" for name in self.partition_by)]
        matches = SharedPath(self.spark, "/".join([self.path, *segments])).glob()
        return ["/".join(path.split("/")[-len(segments) :]) for path in matches]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of metadata rows."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(arrow_table, schema).coalesce(1)
        if rows
        else create_empty_df(spark, schema)
    )


def _unique_folder_name(version: int) -> str:
    """Return a version folder name. The random suffix isolates a retry from files left by an interrupted write."""
    return f"version=v{version}-{uuid.uuid4().hex[:8]}"


def _folder_name_sql(partition_cols: Sequence[str]) -> str:
    return f"""concat_ws({", ".join(["'/'", *(f"concat('{name}=', {name})" for name in partition_cols)])})"""
