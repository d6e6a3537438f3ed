"""Parquet write options."""

# Skip dictionary encoding for these columns: Parquet would build a dictionary in every file, only to discard it.
_HIGH_CARDINALITY_COLUMNS = """
    id api_id url title obverse_picture reverse_picture comments tags raw_json path content coin_api_id notes
""".split()

WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}
