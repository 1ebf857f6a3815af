"""Storage layer: table definitions, Parquet tables, validated loads and text exports."""
