"""Writers: Parquet datasets that are replaced safely, and JDBC tables that are appended to."""
