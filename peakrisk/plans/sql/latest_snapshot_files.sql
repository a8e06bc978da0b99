-- uses: snapshot_files
SELECT file_path, ano, ingestion_stamp, size_bytes FROM snapshot_files WHERE age = 1
