"""End-to-end jobs that read and write the store: loading, merging, querying and exporting."""
