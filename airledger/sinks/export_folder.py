"""Write node tree backups to a folder of ``<export_id>.json`` files."""

from pyspark.sql import DataFrame

from airledger.task_files import staging_area


def write_exports(exports_df: DataFrame, folder: str) -> None:
    """Write each ``body`` to its own file. A null body produces a blank file, which readers treat as invalid."""

    def write_files(batches):
        for batch in batches:
            for export in batch.to_pylist():
                file_writer.replace(
                    f"{export['export_id']}.json",
                    [f"{export['body'] or ''}\n".encode()],
                )
            yield batch.select(["export_id"])

    with staging_area(exports_df.sparkSession, folder) as file_writer:
        written_df = exports_df.select("export_id", "body").mapInArrow(
            write_files, "export_id bigint"
        )
        written_df.write.format("noop").mode("append").save()
