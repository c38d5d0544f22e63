"""DataFrame -> DataFrame operators over the fact table and the dump files."""
