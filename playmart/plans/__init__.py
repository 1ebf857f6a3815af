"""The load jobs: daily, bulk, backfill and reload, from raw files to exported rankings."""
